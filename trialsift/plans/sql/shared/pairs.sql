WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY condition) AS n
    FROM (SELECT DISTINCT row_id, condition FROM ${listings})
)
SELECT
    a.condition AS condition_a, b.condition AS condition_b,
    count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM members AS a JOIN members AS b ON a.row_id = b.row_id AND a.condition < b.condition
GROUP BY ALL
HAVING n_both >= 2
