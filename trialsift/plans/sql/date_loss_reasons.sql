SELECT
    column_name,
    CASE
        WHEN parsed IS NOT NULL THEN 'parsed'
        WHEN coalesce(value, '') = '' THEN 'missing'
        WHEN len(runs) = 2 AND runs[1] BETWEEN 1901 AND 9999 AND runs[2] BETWEEN 1 AND 12
            THEN 'no_day'
        WHEN len(runs) < 3 THEN 'too_few_numbers'
        WHEN runs[1] <= 1900 AND runs[3] <= 1900 THEN 'no_year'
        ELSE 'impossible'
    END AS outcome,
    count(*) AS n
FROM (SELECT *, regexp_extract_all(value, '[0-9]+')::BIGNUM[] AS runs FROM ${date_texts})
GROUP BY ALL
