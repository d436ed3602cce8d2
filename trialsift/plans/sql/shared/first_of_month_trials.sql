-- A text of exactly two digit runs gets a third. It reads as a date only if the first is a year.
WITH records AS (
    SELECT row_id, regexp_replace(
        COLUMNS('^(start_date|completion_date)$'), '^\D*(\d+\D+\d+)\D*$', '\1-1'
    ) AS '\1'
    FROM trial_records
)
FROM ${with_dates}
