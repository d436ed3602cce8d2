WITH cells AS (
    SELECT row_id, enrollment, CASE
        WHEN regexp_full_match(enrollment, ' *\d{1,3}(,\d{3})+ *') THEN replace(enrollment, ',', '')
        ELSE enrollment
    END AS value
    FROM trial_records
), readings AS (
    SELECT
        row_id, enrollment,
        CASE WHEN number = floor(number) AND number BETWEEN 0 AND 999999999 THEN number END
            AS exact,
        CASE WHEN regexp_full_match(
            enrollment, '(?i) *((about|approx\.?|approximately|~) *|\d{1,9} *(-|to) *)\d{1,9} *'
        ) THEN floor(list_avg(regexp_extract_all(enrollment, '\d+')::BIGINT[])) END AS estimate
    FROM ${with_number}
)
SELECT row_id, enrollment, coalesce(exact, estimate)::INTEGER AS participants, CASE
    WHEN exact IS NOT NULL THEN 'exact'
    WHEN estimate IS NOT NULL THEN 'estimate'
    WHEN trim(enrollment, ' ') <> '' THEN 'unreadable'
    ELSE 'missing'
END AS enrollment_reading
FROM readings
