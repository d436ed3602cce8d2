SELECT
    coalesce(updated_at, received_at)::DATE AS update_day,
    count(*) AS n_updates,
    count(*) FILTER (received_at > updated_at + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (coalesce(study_type, '') = '') AS missing_study_type,
    count(*) FILTER (coalesce(conditions, '') = '') AS missing_conditions,
    count(*) FILTER (start_date IS NULL) AS missing_start_date,
    count(*) FILTER (completion_date IS NULL) AS missing_completion_date,
    count(*) FILTER (coalesce(study_status, '') = '') AS missing_study_status
FROM ${update_history}
GROUP BY ALL
