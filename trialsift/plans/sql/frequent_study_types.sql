SELECT study_type, count(*) AS frequency
FROM trial_records
WHERE study_type IS NOT NULL
GROUP BY ALL
HAVING frequency >= 8
ORDER BY frequency DESC, study_type
