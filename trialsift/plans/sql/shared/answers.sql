-- The four answers and their contributing records, for the rows of `records`.
WITH cleaned AS ${with_dates},
types AS (
    SELECT study_type AS label, count(*) AS n FROM cleaned
    WHERE study_type IS NOT NULL GROUP BY ALL HAVING n >= 8
),
pieces AS (
    SELECT trim(unnest(string_split(conditions, '|')), ' ') AS label FROM cleaned
    WHERE conditions <> ''
),
leaders AS (
    SELECT label, count(*) AS n FROM pieces
    WHERE label <> '' GROUP BY ALL ORDER BY n DESC, label LIMIT 10
),
lengths AS (
    SELECT count(duration_months) AS n, round(avg(duration_months), 2) AS months
    FROM ${with_duration}
),
years AS (
    SELECT year(completion_date)::VARCHAR AS label FROM cleaned
    WHERE completion_date IS NOT NULL AND study_status = 'COMPLETED'
        AND regexp_matches(conditions, '[Dd]iabetes')
)
SELECT 'study_type' AS section, label, n, NULL::DOUBLE AS months FROM types
UNION ALL SELECT 'condition', label, n, NULL FROM leaders
UNION ALL SELECT 'duration', 'mean', NULL, months FROM lengths
UNION ALL SELECT 'diabetes_year', label, count(*), NULL FROM years GROUP BY label
UNION ALL SELECT 'contributed', 'q1', sum(n)::BIGINT, NULL FROM types
UNION ALL SELECT 'contributed', 'q2', count(*), NULL FROM pieces
UNION ALL SELECT 'contributed', 'q3', n, NULL FROM lengths
UNION ALL SELECT 'contributed', 'q4', count(*), NULL FROM years
