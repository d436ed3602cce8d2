SELECT topic, completion_year, count(DISTINCT row_id) AS n_trials
FROM ${completed} JOIN topic_terms ON contains(conditions, term)
WHERE topic <> '' AND term <> ''
GROUP BY ALL
