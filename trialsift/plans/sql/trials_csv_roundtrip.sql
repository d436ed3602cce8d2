SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') AS '\0' FROM trial_records
