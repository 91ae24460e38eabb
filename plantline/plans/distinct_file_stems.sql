-- Distinct names before the last '_' of .csv files that have one.
SELECT DISTINCT regexp_extract(name, '^(.*)_', 1) AS stem
FROM (SELECT DISTINCT regexp_extract(file_path, '[^/]*$') AS name FROM plc_log_lines)
WHERE ends_with(name, '.csv') AND contains(name, '_')
