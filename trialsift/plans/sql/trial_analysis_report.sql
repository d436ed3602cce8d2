WITH records AS ${export_records}
FROM ${answers}
