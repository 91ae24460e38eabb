-- Literal replacements applied in order.
SELECT file_path, line_no, replace(replace(line, '$RT_', 'CTRL_'), ';', ',') AS line FROM plc_log_lines
