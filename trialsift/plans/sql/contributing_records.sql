WITH types AS (
    SELECT count(study_type) AS n FROM trial_records GROUP BY study_type HAVING n >= 8
),
pieces AS (SELECT unnest(string_split(nullif(conditions, ''), '|')) FROM trial_records)
SELECT
    (SELECT count(*) FROM trial_records) AS n_rows,
    (SELECT sum(n)::BIGINT FROM types) AS contributed_rows_q1,
    (SELECT count(*) FROM pieces) AS contributed_rows_q2,
    (SELECT count(duration_months) FROM ${timed_trials}) AS contributed_rows_q3,
    (SELECT count(*) FROM ${completed} WHERE on_diabetes) AS contributed_rows_q4
