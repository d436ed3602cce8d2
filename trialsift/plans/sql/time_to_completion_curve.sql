WITH cleaned AS (
    SELECT
        study_type, start_date, least(planned, DATE '2025-01-01') AS completion_date,
        coalesce(study_status = 'COMPLETED' AND planned <= DATE '2025-01-01', false) AS completed
    FROM (SELECT * RENAME (completion_date AS planned) FROM ${trials})
    WHERE study_type IS NOT NULL AND start_date <= planned AND start_date <= DATE '2025-01-01'
    QUALIFY count(*) OVER (PARTITION BY study_type) >= 8
), months AS (
    SELECT
        study_type, month,
        (sum(count(*)) OVER (PARTITION BY study_type ORDER BY month DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (completed) AS n_completed,
        count(*) FILTER (NOT completed) AS n_censored
    FROM (SELECT *, ceil(duration_months)::INTEGER AS month FROM ${with_duration})
    GROUP BY study_type, month
)
SELECT *, product(1 - n_completed / n_at_risk) OVER curve AS share_unfinished
FROM months
WINDOW curve AS (PARTITION BY study_type ORDER BY month)
