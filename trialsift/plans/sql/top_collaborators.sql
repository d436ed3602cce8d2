SELECT collaborator, count(*) AS frequency, count(DISTINCT nullif(sponsor, '')) AS n_sponsors
FROM (
    SELECT sponsor, trim(unnest(string_split(collaborators, '|')), ' ') AS collaborator
    FROM trial_records
)
WHERE collaborator <> ''
GROUP BY ALL
ORDER BY frequency DESC, collaborator
LIMIT 10
