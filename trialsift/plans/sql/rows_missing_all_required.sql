SELECT * FROM ${trials}
WHERE concat(study_type, conditions, study_status, start_date, completion_date) = ''
