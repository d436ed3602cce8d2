SELECT column_name, count(row_id) FILTER (coalesce(value, '') = '') AS n_missing
FROM (DESCRIBE trial_records) LEFT JOIN ${cells} USING (column_name)
GROUP BY ALL
