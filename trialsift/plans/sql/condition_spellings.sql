SELECT
    spelling, frequency,
    first(spelling) OVER (variants ORDER BY frequency DESC, spelling) AS preferred,
    (sum(frequency) OVER variants)::BIGINT AS total_frequency
FROM (SELECT condition AS spelling, count(*) AS frequency FROM ${listings} GROUP BY ALL)
WINDOW variants AS (PARTITION BY trim(regexp_replace(lower(spelling), '[ \t]+', ' ', 'g'), ' '))
