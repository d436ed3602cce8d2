WITH cells AS ${cells}
SELECT
    column_name, 'string' AS data_type,
    count(value) AS n, count(number) AS n_numbers,
    avg(number) AS mean, stddev_samp(number) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM (DESCRIBE trial_records) LEFT JOIN ${with_number} USING (column_name)
WHERE column_name <> 'row_id'
GROUP BY ALL
