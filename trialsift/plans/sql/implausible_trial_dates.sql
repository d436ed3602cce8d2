SELECT row_id, nct_number, start_date, completion_date, CASE
    WHEN year(start_date) NOT BETWEEN 1950 AND 2075
        OR year(completion_date) NOT BETWEEN 1950 AND 2075 THEN 'year_out_of_range'
    WHEN completion_date < start_date THEN 'ends_before_start'
    WHEN duration_months > 600 THEN 'too_long'
END AS date_problem
FROM ${timed_trials}
WHERE date_problem IS NOT NULL
