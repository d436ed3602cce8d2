WITH lines AS ${cut_lines},
headers AS (
    SELECT file_id, fields AS names, [
        list_position([
            translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
            FOR name IN fields
        ], wanted)
        FOR wanted IN [
            'nct_number', 'study_title', 'acronym', 'study_status', 'conditions', 'sponsor',
            'collaborators', 'enrollment', 'funder_type', 'study_type', 'start_date',
            'completion_date'
        ]
    ] AS places
    FROM lines WHERE is_header
)
SELECT
    file_id,
    fields[places[1]] AS nct_number,
    fields[places[2]] AS study_title,
    fields[places[3]] AS acronym,
    fields[places[4]] AS study_status,
    fields[places[5]] AS conditions,
    fields[places[6]] AS sponsor,
    fields[places[7]] AS collaborators,
    fields[places[8]] AS enrollment,
    fields[places[9]] AS funder_type,
    fields[places[10]] AS study_type,
    fields[places[11]] AS start_date,
    fields[places[12]] AS completion_date,
    [
        {'name': names[place], 'value': fields[place]}
        FOR place IN range(1, len(names) + 1)
        IF fields[place] IS NOT NULL AND NOT list_contains(places, place)
    ] AS other_fields
FROM lines JOIN headers USING (file_id)
WHERE NOT is_header
