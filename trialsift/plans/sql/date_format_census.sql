SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS n, count(parsed) AS n_parsed, min(value) AS example
FROM ${date_texts}
WHERE value IS NOT NULL
GROUP BY ALL
