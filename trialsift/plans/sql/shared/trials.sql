WITH records AS (FROM trial_records)
FROM ${with_dates}
