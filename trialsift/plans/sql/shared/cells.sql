-- One row for each record and text column.
FROM trial_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
