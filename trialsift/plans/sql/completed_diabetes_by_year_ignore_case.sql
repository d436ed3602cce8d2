SELECT
    completion_year,
    count(*) AS diabetes_trials,
    count(*) FILTER (NOT on_diabetes) AS missed_trials
FROM ${completed}
WHERE contains(translate(conditions, 'DIABETS', 'diabets'), 'diabetes')
GROUP BY ALL
