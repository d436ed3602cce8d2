SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE trial_records))::INTEGER AS n_columns
FROM trial_records
