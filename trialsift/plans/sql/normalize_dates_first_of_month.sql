SELECT
    row_id, lenient.start_date, lenient.completion_date,
    lenient.start_date IS DISTINCT FROM plain.start_date AS start_day_assumed,
    lenient.completion_date IS DISTINCT FROM plain.completion_date AS completion_day_assumed
FROM ${first_of_month_trials} AS lenient JOIN ${trials} AS plain USING (row_id)
