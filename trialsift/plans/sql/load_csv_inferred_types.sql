WITH extract AS (
    SELECT unnest(range(1, 8)) AS position, nullif(unnest([
        row_id::VARCHAR, nct_number, enrollment,
        CASE WHEN regexp_full_match(enrollment, '[0-9]{1,9}') THEN enrollment END,
        start_date::VARCHAR, completion_date::VARCHAR, printf('%.8f', duration_months)
    ]), '') AS value
    FROM ${timed_trials}
), names AS (
    SELECT unnest(range(1, 8)) AS position, unnest([
        'row_id', 'nct_number', 'enrollment', 'participants', 'start_date', 'completion_date',
        'duration_months'
    ]) AS column_name
), cells AS (
    SELECT
        *,
        try_cast(regexp_extract(value, '^ *[+-]?\d+ *$') AS BIGINT) AS whole,
        try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM names LEFT JOIN extract USING (position)
), typed AS (
    SELECT *, CASE count(value) OVER own
        WHEN 0 THEN 'string'
        WHEN count(try_cast(whole AS INTEGER)) OVER own THEN 'int'
        WHEN count(whole) OVER own THEN 'bigint'
        WHEN count(number) OVER own THEN 'double'
        WHEN count(day) OVER own THEN 'date'
        ELSE 'string'
    END AS data_type
    FROM ${with_number}
    WINDOW own AS (PARTITION BY position)
)
SELECT
    position::INTEGER AS position, column_name, data_type, count(value) AS n_values,
    min(number) FILTER (data_type <> 'string') AS min_number,
    max(number) FILTER (data_type <> 'string') AS max_number,
    avg(number) FILTER (data_type <> 'string') AS mean,
    min(day) FILTER (data_type = 'date') AS min_date,
    max(day) FILTER (data_type = 'date') AS max_date
FROM typed
GROUP BY ALL
