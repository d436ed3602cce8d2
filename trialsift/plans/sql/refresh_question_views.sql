SELECT 'before' AS stage, * FROM (WITH records AS (FROM trial_records) FROM ${answers})
UNION ALL
SELECT 'after', * FROM (WITH records AS ${merged_records} FROM ${answers})
