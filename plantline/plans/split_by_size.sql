-- Part of each data line when files are cut at 65536 bytes, header repeated.
WITH h AS (
    SELECT file_path, strlen(line) + 1 AS hb FROM plc_log_lines WHERE line_no = 0
),
d AS (
    SELECT file_path, line_no,
           coalesce(sum(strlen(line) + 1) OVER (PARTITION BY file_path ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
    FROM plc_log_lines WHERE line_no >= 1
)
SELECT d.file_path, d.line_no, CAST(1 + floor(d.b / (65536 - coalesce(h.hb, 0))) AS INTEGER) AS part
FROM d LEFT JOIN h ON d.file_path = h.file_path
