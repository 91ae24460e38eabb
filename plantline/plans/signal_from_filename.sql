-- The tag of every export file.
SELECT file_path, CASE WHEN instr(name, 'SOL_A') > 0 THEN
                CASE WHEN instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') > 0
                     THEN substr(name, instr(name, 'SOL_A') + 7,
                                 instr(substr(name, instr(name, 'SOL_A') + 7), '_Values.csv') - 1) END
            ELSE split_part(name, '.csv', 1) END AS tag
FROM (SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM tag_file_lines)
