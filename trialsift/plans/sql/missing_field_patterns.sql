SELECT
    coalesce(study_type, '') = '' AS no_study_type,
    coalesce(conditions, '') = '' AS no_conditions,
    start_date IS NULL AS no_start_date,
    completion_date IS NULL AS no_completion_date,
    coalesce(study_status, '') = '' AS no_study_status,
    count(*) AS n
FROM ${trials}
GROUP BY ALL
