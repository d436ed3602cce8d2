SELECT row_id, study_type, study_status, funder_type, concat_ws(
    ',',
    CASE WHEN count(study_type) OVER (PARTITION BY study_type) BETWEEN 1 AND 7
        THEN 'study_type' END,
    CASE WHEN count(study_status) OVER (PARTITION BY study_status) BETWEEN 1 AND 7
        THEN 'study_status' END,
    CASE WHEN count(funder_type) OVER (PARTITION BY funder_type) BETWEEN 1 AND 7
        THEN 'funder_type' END
) AS rare_columns
FROM trial_records
QUALIFY rare_columns <> ''
