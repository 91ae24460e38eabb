-- Per tag, first row per timestamp; rows whose delta reaches ten times the lower median.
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
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tag, timestamp ORDER BY file_path, line_no) AS rn
                   FROM readings) WHERE rn = 1
),
dl AS (
    SELECT tag, file_path, line_no, timestamp,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY tag ORDER BY timestamp))) * 1000 AS delta_ns
    FROM firsts
),
t AS (
    SELECT tag, CAST(10 * quantile_disc(delta_ns, 0.5) AS BIGINT) AS threshold_ns
    FROM dl WHERE delta_ns IS NOT NULL GROUP BY tag
)
SELECT dl.tag, dl.file_path, dl.line_no, dl.timestamp, dl.delta_ns, t.threshold_ns
FROM dl JOIN t ON dl.tag = t.tag
WHERE dl.delta_ns >= t.threshold_ns
