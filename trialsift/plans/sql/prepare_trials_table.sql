WITH records AS ${export_records}
SELECT * FROM ${with_dates}
