-- The non-blank export lines, each cut into fields on its own.
SELECT
    *,
    line_no = min(line_no) OVER file AS is_header,
    arg_min(line_text, line_no) OVER file AS header,
    regexp_extract_all(',' || line_text, ',("[^"]*"?[^,]*|[^,]*)', 1) AS written,
    [nullif(regexp_replace(field, '^"([^"]*)"?$', '\1'), '') FOR field IN written] AS fields
FROM export_lines
WHERE trim(line_text, ' ') <> ''
WINDOW file AS (PARTITION BY file_id)
