WITH sponsors AS (
    SELECT
        sponsor, count(*) AS n_trials,
        count(*) FILTER (study_status = 'COMPLETED') AS n_completed,
        avg(duration_months) AS mean_months
    FROM ${timed_trials}
    WHERE sponsor <> ''
    GROUP BY ALL
),
leaders AS (
    SELECT
        sponsor, count(*) AS n,
        first(condition ORDER BY frequency DESC, condition) AS top_condition
    FROM (SELECT sponsor, condition, count(*) AS frequency FROM ${listings} GROUP BY ALL)
    GROUP BY ALL
)
SELECT sponsors.*, coalesce(n, 0) AS n_conditions, top_condition
FROM sponsors LEFT JOIN leaders USING (sponsor)
