SELECT file_id, line_no, kind AS reason, len(fields)::INTEGER AS n_fields, line_text
FROM ${judged_lines}
WHERE kind NOT IN ('header', 'sound')
