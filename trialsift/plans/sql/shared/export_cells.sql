-- One row for each export record and field position, named by the commonest header.
WITH lines AS ${cut_lines},
commonest AS (
    SELECT any_value(fields) AS names FROM lines WHERE is_header
    GROUP BY line_text ORDER BY count(*) DESC, line_text LIMIT 1
),
cells AS (
    SELECT
        position::INTEGER AS position,
        (FROM commonest)[position] AS column_name,
        line_no,
        fields[position] AS value
    FROM range(1, 13) AS positions (position) LEFT JOIN lines ON NOT is_header
)
FROM ${with_number}
