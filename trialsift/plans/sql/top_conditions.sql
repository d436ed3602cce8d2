SELECT condition, count(*) AS frequency
FROM ${listings}
GROUP BY ALL
ORDER BY frequency DESC, condition
LIMIT 10
