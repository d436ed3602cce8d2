WITH records AS (SELECT DISTINCT * FROM trial_updates)
FROM ${with_dates}
