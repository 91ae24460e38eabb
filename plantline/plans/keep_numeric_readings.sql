-- Data lines whose value (quotes trimmed) is a number.
SELECT file_path, line_no, value FROM (
    SELECT file_path, line_no, TRY_CAST(trim(CASE WHEN instr(line, ',') > 0 THEN substr(line, instr(line, ',') + 1) END, '"') AS DOUBLE) AS value
    FROM tag_file_lines WHERE NOT (line_no = 0 AND line = 'timestamp,value')
) WHERE value IS NOT NULL
