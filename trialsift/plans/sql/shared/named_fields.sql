-- The `fields` of each row of `cut`, by position.
SELECT
    file_id,
    fields[1] AS nct_number,
    fields[2] AS study_title,
    fields[3] AS acronym,
    fields[4] AS study_status,
    fields[5] AS conditions,
    fields[6] AS sponsor,
    fields[7] AS collaborators,
    fields[8] AS enrollment,
    fields[9] AS funder_type,
    fields[10] AS study_type,
    fields[11] AS start_date,
    fields[12] AS completion_date
FROM cut
