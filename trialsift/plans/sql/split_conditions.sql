SELECT
    row_id,
    generate_subscripts(pieces, 1)::INTEGER AS position,
    trim(unnest(pieces), ' ') AS condition
FROM (
    SELECT row_id, string_split(conditions, '|') AS pieces FROM trial_records WHERE conditions <> ''
)
