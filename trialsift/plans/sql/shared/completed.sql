SELECT
    *,
    year(completion_date)::INTEGER AS completion_year,
    regexp_matches(conditions, '[Dd]iabetes') AS on_diabetes
FROM ${trials}
WHERE study_status = 'COMPLETED' AND completion_date IS NOT NULL
