SELECT lower(condition) AS condition, count(*) AS frequency
FROM ${listings}
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
