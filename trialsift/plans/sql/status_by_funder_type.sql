SELECT
    funder_type, study_status, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY funder_type) AS share
FROM (
    FROM trial_records
    QUALIFY count(funder_type) OVER (PARTITION BY funder_type) >= 8
        AND count(study_status) OVER (PARTITION BY study_status) >= 8
)
GROUP BY funder_type, study_status
