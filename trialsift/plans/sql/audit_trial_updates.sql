WITH updates AS (
    FROM (SELECT * EXCLUDE (updated_at, received_at) FROM ${latest_updates})
    UNPIVOT INCLUDE NULLS (
        new_value FOR column_name IN (COLUMNS(* EXCLUDE (update_id, nct_number)))
    )
), loaded AS (
    FROM trial_records
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, nct_number))))
), records AS (
    SELECT *, old_value AS start_date, new_value AS completion_date
    FROM updates LEFT JOIN loaded USING (nct_number, column_name)
    WHERE coalesce(old_value, '') <> coalesce(new_value, '')
)
SELECT nct_number, row_id, update_id, column_name, old_value, new_value, CASE
    WHEN row_id IS NULL THEN 'added'
    WHEN coalesce(old_value, '') = '' THEN 'filled'
    WHEN coalesce(new_value, '') = '' THEN 'cleared'
    WHEN column_name IN ('start_date', 'completion_date') AND start_date = completion_date
    THEN 'reformatted'
    ELSE 'changed'
END AS change
FROM ${with_dates}
