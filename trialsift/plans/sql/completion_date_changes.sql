WITH cleaned AS (
    SELECT
        nct_number,
        first(completion_date ORDER BY updated_at NULLS FIRST, update_id) AS start_date,
        last(completion_date ORDER BY updated_at NULLS FIRST, update_id) AS completion_date
    FROM ${update_history}
    WHERE nct_number <> '' AND completion_date IS NOT NULL
    GROUP BY nct_number
)
SELECT
    nct_number, start_date AS first_completion, completion_date AS latest_completion,
    duration_months AS months_moved, year(start_date) <> year(completion_date) AS changes_year
FROM ${with_duration}
WHERE start_date <> completion_date
