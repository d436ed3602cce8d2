-- The rows of `records` with real dates, from the first three digit runs of each date text.
SELECT * EXCLUDE (dates) REPLACE (dates[1] AS start_date, dates[2] AS completion_date)
FROM (
    SELECT *, [
        CASE
            WHEN n[1] BETWEEN 1901 AND 9999 THEN try(make_date(n[1], n[2], n[3]))
            WHEN n[3] BETWEEN 1901 AND 9999 THEN try(make_date(n[3], n[2], n[1]))
        END
        FOR n IN [
            [try_cast(run AS INTEGER) FOR run IN regexp_extract_all(written, '[0-9]+')]
            FOR written IN [start_date, completion_date]
        ]
    ] AS dates
    FROM records
)
