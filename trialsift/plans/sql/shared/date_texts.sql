-- Each date text beside the date that it gives.
SELECT
    column_name, value,
    CASE column_name WHEN 'start_date' THEN start_date ELSE completion_date END AS parsed
FROM ${cells} JOIN ${trials} USING (row_id)
WHERE column_name IN ('start_date', 'completion_date')
