SELECT
    condition, count(duration_months) AS n_trials,
    avg(duration_months) AS mean_months, median(duration_months) AS median_months
FROM (SELECT DISTINCT row_id, condition, duration_months FROM ${listings})
GROUP BY ALL
HAVING n_trials >= 8
