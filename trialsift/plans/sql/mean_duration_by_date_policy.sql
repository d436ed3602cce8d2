WITH cleaned AS (
    SELECT 'drop' AS missing_day, start_date, completion_date FROM ${trials}
    UNION ALL
    SELECT 'first', start_date, completion_date FROM ${first_of_month_trials}
)
SELECT
    missing_day,
    count(duration_months) AS contributed_rows,
    round(avg(duration_months), 2) AS average_duration_months
FROM (VALUES ('drop'), ('first')) AS policies (missing_day)
LEFT JOIN ${with_duration} USING (missing_day)
GROUP BY ALL
