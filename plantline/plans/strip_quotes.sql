-- Value text with all, or at most one, surrounding quotes removed.
SELECT file_path, line_no, raw, trim(raw, '"') AS value, regexp_replace(raw, '^"|"$', '', 'g') AS once
FROM (SELECT file_path, line_no, CASE WHEN instr(line, ',') > 0 THEN substr(line, instr(line, ',') + 1) END AS raw FROM tag_file_lines)
