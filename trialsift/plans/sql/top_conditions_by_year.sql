SELECT
    completion_year,
    row_number() OVER (PARTITION BY completion_year ORDER BY frequency DESC, condition)::INTEGER
        AS place,
    condition, frequency
FROM (
    SELECT year(completion_date)::INTEGER AS completion_year, condition, count(*) AS frequency
    FROM ${listings}
    WHERE study_status = 'COMPLETED' AND completion_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
