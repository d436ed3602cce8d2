WITH counted AS (
    SELECT *, len(list_filter([
        nct_number, study_title, acronym, study_status, conditions, sponsor, collaborators,
        enrollment, funder_type, study_type, start_date, completion_date
    ], lambda field: field <> '')) AS n_filled
    FROM trial_records
)
SELECT * EXCLUDE (n_filled)
FROM counted
QUALIFY NOT regexp_full_match(coalesce(nct_number, ''), 'NCT[0-9]+')
    OR row_number() OVER (PARTITION BY nct_number ORDER BY n_filled DESC, row_id) = 1
