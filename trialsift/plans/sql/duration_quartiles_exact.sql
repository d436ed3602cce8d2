SELECT
    count(duration_months) AS n,
    quantile_cont(duration_months, 0.25) AS p25,
    quantile_cont(duration_months, 0.5) AS p50,
    quantile_cont(duration_months, 0.75) AS p75
FROM ${timed_trials}
