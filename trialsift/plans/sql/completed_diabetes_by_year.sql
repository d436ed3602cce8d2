SELECT completion_year, count(*) AS diabetes_trials
FROM ${completed}
WHERE on_diabetes
GROUP BY ALL
ORDER BY completion_year
