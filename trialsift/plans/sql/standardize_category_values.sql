WITH cells AS (
    SELECT
        row_id,
        unnest([1, 2, 3]) AS position,
        unnest(['study_type', 'study_status', 'funder_type']) AS column_name,
        unnest([study_type, study_status, funder_type]) AS value
    FROM trial_records
), coded AS (
    SELECT *, coalesce(
        (SELECT min(code) FROM registry_codes WHERE field_name = column_name AND code = value),
        (
            SELECT min(code) FROM registry_codes
            WHERE field_name = column_name
                AND code = trim(regexp_replace(upper(value), '[ \t,_-]+', '_', 'g'), '_')
        )
    ) AS meant
    FROM cells
)
SELECT
    row_id,
    max(meant) FILTER (position = 1) AS study_type,
    max(meant) FILTER (position = 2) AS study_status,
    max(meant) FILTER (position = 3) AS funder_type,
    coalesce(string_agg(column_name ORDER BY position) FILTER (meant <> value), '')
        AS corrected_columns,
    coalesce(string_agg(column_name ORDER BY position) FILTER (meant IS NULL AND value <> ''), '')
        AS cleared_columns
FROM coded
GROUP BY row_id
