WITH records AS ${latest_updates}
SELECT year(completion_date)::INTEGER AS completion_year, count(*) AS diabetes_trials
FROM ${with_dates}
WHERE completion_date IS NOT NULL AND study_status = 'COMPLETED'
    AND regexp_matches(conditions, '[Dd]iabetes')
GROUP BY ALL
