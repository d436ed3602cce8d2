SELECT column_name, value, count(*) AS n
FROM ${cells}
WHERE column_name IN ('study_type', 'study_status', 'funder_type')
GROUP BY ALL
ORDER BY column_name, n DESC, value NULLS FIRST
