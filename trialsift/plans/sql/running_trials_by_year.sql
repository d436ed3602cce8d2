SELECT
    calendar_year::INTEGER AS calendar_year,
    count(*) AS n_running,
    count(*) FILTER (year(start_date) = calendar_year) AS n_started,
    count(*) FILTER (year(completion_date) = calendar_year) AS n_ended
FROM (
    SELECT *, unnest(generate_series(year(start_date), year(completion_date))) AS calendar_year
    FROM ${trials}
    WHERE start_date <= completion_date
)
GROUP BY ALL
