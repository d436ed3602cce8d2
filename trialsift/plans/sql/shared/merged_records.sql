WITH latest AS ${latest_updates}
SELECT row_id, NULL::BIGINT AS update_id, * EXCLUDE (row_id)
FROM trial_records ANTI JOIN latest USING (nct_number)
UNION ALL
SELECT NULL, * EXCLUDE (updated_at, received_at) FROM latest
