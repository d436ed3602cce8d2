SELECT *, (SELECT min(field_name) FROM registry_codes WHERE code = value) AS belongs_to
FROM (
    SELECT column_name, value, count(*) AS n
    FROM ${cells} ANTI JOIN registry_codes ON field_name = column_name AND code = value
    WHERE column_name IN ('study_type', 'study_status', 'funder_type') AND value <> ''
    GROUP BY ALL
)
