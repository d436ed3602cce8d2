-- The rows of `cleaned` with their length in months, null unless both dates are known.
SELECT *, round(
    12 * (year(completion_date) - year(start_date)) + month(completion_date) - month(start_date)
    + CASE
        WHEN start_date = last_day(start_date) AND completion_date = last_day(completion_date)
        THEN 0
        ELSE (day(completion_date) - day(start_date)) / 31
    END,
    8
) AS duration_months
FROM cleaned
