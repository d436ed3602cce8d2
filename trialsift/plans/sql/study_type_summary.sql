SELECT
    study_type, count(*) AS frequency,
    count(duration_months) AS n_dated, avg(duration_months) AS mean_months,
    count(people) AS n_sized, median(people) AS median_enrollment
FROM (
    SELECT *, try_cast(regexp_extract(enrollment, '^ *(\d{1,9}) *$', 1) AS DOUBLE) AS people
    FROM ${timed_trials}
)
WHERE study_type IS NOT NULL
GROUP BY ALL
HAVING frequency >= 8
