-- Data lines with their tag's raw value and every distinct mapping of the tag.
WITH d AS (
    SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]*$') AS name
    FROM tag_file_lines
    WHERE NOT (line_no = 0 AND line = 'timestamp,value')
)
SELECT d.file_path, d.line_no, CASE WHEN instr(name, 'SOL_A') > 0 THEN
                CASE WHEN instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') > 0
                     THEN substr(name, instr(name, 'SOL_A') + 7,
                                 instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') - 1) END
            ELSE split_part(name, '.csv', 1) END AS tag, CASE WHEN instr(line, ',') > 0 THEN substr(line, instr(line, ',') + 1) END AS raw_value, m.entity, m.signal
FROM d JOIN (SELECT DISTINCT entity, signal, tag FROM signal_map) m ON m.tag = (CASE WHEN instr(name, 'SOL_A') > 0 THEN
                CASE WHEN instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') > 0
                     THEN substr(name, instr(name, 'SOL_A') + 7,
                                 instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') - 1) END
            ELSE split_part(name, '.csv', 1) END)
