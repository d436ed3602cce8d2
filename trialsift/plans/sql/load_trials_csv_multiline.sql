WITH files AS (
    SELECT
        file_id,
        string_agg(line_text || chr(10), '' ORDER BY line_no) AS content,
        '("(?:[^"]|"")*"|[^,\n]*)' AS a_field
    FROM export_lines GROUP BY file_id
),
texts AS (
    SELECT file_id, a_field, unnest(found) AS text, generate_subscripts(found, 1) AS place
    FROM (
        SELECT
            *,
            regexp_extract_all(content, '(' || a_field || '(?:,' || a_field || ')*)\n', 1) AS found
        FROM files
    )
),
cut AS (
    SELECT file_id, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || text, ',' || a_field, 1)
    ] AS fields
    FROM texts
    WHERE trim(text, ' ') <> ''
    QUALIFY place > min(place) OVER (PARTITION BY file_id)
)
SELECT * FROM ${named_fields}
