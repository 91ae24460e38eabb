-- Physical lines per file less the header.
SELECT file_path, count(*) - 1 AS rows FROM plc_log_lines GROUP BY file_path
