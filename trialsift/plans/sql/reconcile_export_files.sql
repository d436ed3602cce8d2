SELECT
    file_id,
    count(*) AS n_lines,
    count(*) FILTER (kind IS NULL) AS n_blank,
    count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'sound') AS n_sound,
    count(*) FILTER (kind = 'repeated_header') AS n_repeated_header,
    count(*) FILTER (kind = 'open_quote') AS n_open_quote,
    count(*) FILTER (kind = 'too_few_fields') AS n_too_few_fields,
    count(*) FILTER (kind = 'too_many_fields') AS n_too_many_fields
FROM export_lines LEFT JOIN ${judged_lines} USING (file_id, line_no)
GROUP BY file_id
