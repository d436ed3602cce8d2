WITH versions AS (
    SELECT DISTINCT * FROM trial_updates WHERE nct_number <> '' AND study_status <> ''
), entries AS (
    FROM versions
    QUALIFY study_status IS DISTINCT FROM lag(study_status) OVER (
        PARTITION BY nct_number ORDER BY updated_at NULLS FIRST, update_id
    )
), steps AS (
    SELECT
        lag(study_status) OVER history AS from_status,
        study_status AS to_status,
        date_sub('second', lag(updated_at) OVER history, updated_at) AS seconds
    FROM entries
    WINDOW history AS (PARTITION BY nct_number ORDER BY updated_at NULLS FIRST, update_id)
)
SELECT from_status, to_status, count(*) AS n_changes, avg(seconds) / 86400 AS mean_days_between
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
