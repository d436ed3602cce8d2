SELECT
    position, column_name,
    count(line_no) AS n_rows, count(line_no) - count(value) AS n_missing,
    min(value) AS min_value, max(value) AS max_value,
    avg(number) AS mean, stddev_samp(number) AS stddev
FROM ${export_cells}
GROUP BY ALL
