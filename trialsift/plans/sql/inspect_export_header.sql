WITH files AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS texts FROM export_lines GROUP BY ALL
),
counted AS (
    SELECT *, [len(string_split(texts[1], mark)) - 1 FOR mark IN [',', '|', ';', chr(9)]] AS counts
    FROM files
)
SELECT
    file_id,
    texts[1] AS first_line,
    texts[2] AS second_line,
    CASE WHEN list_max(counts) > 0
        THEN ['comma', 'pipe', 'semicolon', 'tab'][list_position(counts, list_max(counts))]
    END AS separator,
    contains(texts[1], 'NCT Number') AND contains(texts[1], 'Study Title') AS has_header
FROM counted
