WITH cut AS (FROM ${cut_lines} WHERE NOT is_header)
FROM ${named_fields}
