-- The non-blank export lines, each with what it is or what is wrong with it.
SELECT *, CASE
    WHEN is_header THEN 'header'
    WHEN line_text = header THEN 'repeated_header'
    WHEN written[-1] SIMILAR TO '"[^"]*' THEN 'open_quote'
    WHEN len(fields) < 12 THEN 'too_few_fields'
    WHEN len(fields) > 12 THEN 'too_many_fields'
    ELSE 'sound'
END AS kind
FROM ${cut_lines}
