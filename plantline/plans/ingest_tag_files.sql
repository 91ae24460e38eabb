-- Numeric per-tag readings joined to every distinct mapping of their tag.
WITH d AS (
    SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]*$') AS name
    FROM tag_file_lines
    WHERE NOT (line_no = 0 AND line = 'timestamp,value')
),
r AS (
    SELECT file_path, line_no,
           TRY_CAST(split_part(line, ',', 1) AS TIMESTAMPTZ) AS timestamp,
           TRY_CAST(trim(CASE WHEN instr(line, ',') > 0 THEN substr(line, instr(line, ',') + 1) END, '"') AS DOUBLE) AS value,
           CASE WHEN instr(name, 'SOL_A') > 0 THEN
                CASE WHEN instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') > 0
                     THEN substr(name, instr(name, 'SOL_A') + 7,
                                 instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') - 1) END
            ELSE split_part(name, '.csv', 1) END AS tag
    FROM d
),
readings AS (
    SELECT * FROM r WHERE timestamp IS NOT NULL AND value IS NOT NULL
)
SELECT r.file_path, r.line_no, r.timestamp, r.value, r.tag, m.entity, m.signal
FROM readings r JOIN (SELECT DISTINCT entity, signal, tag FROM signal_map) m ON m.tag = r.tag
