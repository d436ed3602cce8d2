FROM trial_updates
WHERE nct_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY nct_number ORDER BY updated_at DESC NULLS LAST, update_id DESC
) = 1
