WITH completed AS ${completed},
years AS (
    SELECT unnest(generate_series(min(completion_year), max(completion_year)))::INTEGER
        AS completion_year
    FROM completed WHERE on_diabetes
),
counts AS (
    SELECT
        completion_year,
        count(*) FILTER (on_diabetes) AS diabetes_trials,
        count(row_id) AS completed_trials
    FROM years LEFT JOIN completed USING (completion_year)
    GROUP BY ALL
)
SELECT
    *,
    diabetes_trials / nullif(completed_trials, 0) AS share,
    diabetes_trials - lag(diabetes_trials) OVER (ORDER BY completion_year) AS yearly_change,
    diabetes_trials = max(diabetes_trials) OVER () AS is_peak
FROM counts
