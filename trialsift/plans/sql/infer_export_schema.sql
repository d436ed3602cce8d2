WITH counts AS (
    SELECT
        position, column_name,
        count(value) AS n_values,
        count(number) AS n_numbers,
        count(try_cast(value AS INTEGER)) FILTER (value SIMILAR TO ' *[+-]?\d+ *') AS n_ints,
        count(try_cast(value AS BIGINT)) FILTER (value SIMILAR TO ' *[+-]?\d+ *') AS n_bigints,
        count(try_cast(value AS DATE))
            FILTER (value SIMILAR TO '\d{4}-\d\d-\d\d' AND value >= '0001') AS n_dates
    FROM ${export_cells}
    GROUP BY ALL
)
SELECT
    position, column_name,
    CASE n_values
        WHEN 0 THEN 'string'
        WHEN n_ints THEN 'int'
        WHEN n_bigints THEN 'bigint'
        WHEN n_numbers THEN 'double'
        WHEN n_dates THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    true AS nullable, n_values, n_numbers, n_dates
FROM counts
