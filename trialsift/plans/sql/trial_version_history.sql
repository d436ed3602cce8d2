SELECT
    *,
    lead(updated_at) OVER history AS valid_to,
    lead(update_id) OVER history IS NULL AS is_current
FROM ${update_history}
WHERE nct_number <> ''
WINDOW history AS (PARTITION BY nct_number ORDER BY updated_at NULLS FIRST, update_id)
