SELECT
    round(avg(duration_months), 2) AS average_duration_months,
    count(duration_months) AS contributed_rows
FROM ${timed_trials}
