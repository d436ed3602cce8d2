SELECT
    nct_number,
    count(*) AS n_rows,
    count(DISTINCT [*COLUMNS(* EXCLUDE (row_id, nct_number))]) AS n_versions,
    min(row_id) AS first_row_id
FROM trial_records
WHERE nct_number <> ''
GROUP BY nct_number
HAVING n_rows >= 2
