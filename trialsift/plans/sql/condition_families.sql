WITH RECURSIVE support AS (
    SELECT condition, count(DISTINCT row_id) AS n FROM ${listings} GROUP BY ALL
),
links AS (
    SELECT unnest([condition_a, condition_b]) AS here, unnest([condition_b, condition_a]) AS there
    FROM ${pairs}
    WHERE n_both * 20 >= greatest(n_a, n_b)
),
reached AS (
    SELECT condition, condition AS member FROM support
    UNION
    SELECT condition, there FROM reached JOIN links ON member = here
)
SELECT reached.condition, first(member ORDER BY n DESC, member) AS family, count(*) AS family_size
FROM reached JOIN support ON member = support.condition
GROUP BY ALL
