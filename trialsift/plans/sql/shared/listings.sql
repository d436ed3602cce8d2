-- Each trial once for each non-empty item of its conditions.
FROM (SELECT *, trim(unnest(string_split(conditions, '|')), ' ') AS condition FROM ${timed_trials})
WHERE condition <> ''
