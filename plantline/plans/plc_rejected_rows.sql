-- Data lines of selected files neither kept nor control rows, with the first reason.
WITH s AS (
    SELECT file_path, line_no, line, list_transform(
                regexp_extract_all(regexp_replace(line, '^' || chr(65279), ''), '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS a
    FROM plc_log_lines
    WHERE contains(file_path, 'Htc') AND ends_with(file_path, '.csv')
      AND NOT ends_with(regexp_extract(file_path, '[^/]*$'), '_signal.csv')
),
m AS (
    SELECT stem, upper(substr(e, 1, 1)) || lower(substr(e, 2)) AS entity
        FROM (SELECT lower(fichier) AS stem, arg_max(plc, line_no) AS e FROM entity_map GROUP BY lower(fichier))
),
hd AS (SELECT file_path, a AS h FROM s WHERE line_no = 0),
c AS (
    SELECT s.file_path, s.line_no, s.line, s.a, hd.h, m.entity,
           CASE WHEN a[list_position(h, 'VarName')] = '' THEN NULL ELSE a[list_position(h, 'VarName')] END AS var_name,
           CASE WHEN a[list_position(h, 'TimeString')] = '' THEN NULL ELSE a[list_position(h, 'TimeString')] END AS t_txt,
           CASE WHEN a[list_position(h, 'VarValue')] = '' THEN NULL ELSE a[list_position(h, 'VarValue')] END AS v_txt,
           CASE WHEN a[list_position(h, 'Validity')] = '' THEN NULL ELSE a[list_position(h, 'Validity')] END AS q_txt,
           CASE WHEN a[list_position(h, 'Time_ms')] = '' THEN NULL ELSE a[list_position(h, 'Time_ms')] END AS ms_txt
    FROM s LEFT JOIN hd ON hd.file_path = s.file_path
    LEFT JOIN m ON m.stem = lower(regexp_extract(regexp_extract(s.file_path, '[^/]*$'), '^(.*)_', 1))
    WHERE s.line_no >= 1
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(t_txt, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(t_txt, '%d.%m.%Y %H:%M:%S') END AS lt FROM c
),
k AS (
    SELECT *,
           CASE WHEN entity IS NULL THEN 'unmapped_file'
                WHEN h IS NULL OR len(a) <> len(h) THEN 'field_count'
                WHEN t_txt IS NOT NULL AND lt IS NULL THEN 'bad_time'
                WHEN (v_txt IS NOT NULL AND NOT regexp_full_match(v_txt, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?'))
                  OR (q_txt IS NOT NULL AND NOT regexp_full_match(q_txt, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?'))
                  OR (ms_txt IS NOT NULL AND NOT regexp_full_match(ms_txt, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?')) THEN 'bad_value'
                WHEN var_name IN ('$RT_OFF$', '$RT_DIS$') THEN 'control'
                ELSE 'kept' END AS status,
           CASE WHEN timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR < timezone('Europe/Paris', lt)
                  AND timezone('Europe/Paris', timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Paris', lt) END AS time,
           CAST(replace(v_txt, ',', '.') AS DOUBLE) AS var_value,
           CAST(replace(q_txt, ',', '.') AS DOUBLE) AS validity,
           CAST(replace(ms_txt, ',', '.') AS DOUBLE) AS time_ms
    FROM p
)
SELECT file_path, line_no, line, status AS reason FROM k WHERE status NOT IN ('kept', 'control')
