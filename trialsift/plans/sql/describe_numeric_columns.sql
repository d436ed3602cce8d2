WITH measures AS (
    SELECT COLUMNS('l_(linenumber|quantity|extendedprice|discount|tax)')::DOUBLE FROM lineitem
),
cells AS (FROM measures UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT
    column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM (DESCRIBE measures) LEFT JOIN cells USING (column_name)
GROUP BY ALL
