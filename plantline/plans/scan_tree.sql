-- Selected PLC files with name, export folder and line count.
SELECT file_path,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       CASE WHEN len(string_split(file_path, '/')) >= 3
            THEN string_split(file_path, '/')[len(string_split(file_path, '/')) - 2] END AS sub_folder,
       count(*) AS lines
FROM plc_log_lines
WHERE contains(file_path, 'Htc') AND ends_with(file_path, '.csv')
  AND NOT ends_with(regexp_extract(file_path, '[^/]*$'), '_signal.csv')
GROUP BY file_path
