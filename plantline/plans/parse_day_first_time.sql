-- Second field of every data line read as a Paris day-first time, in UTC.
WITH s AS (
    SELECT file_path, line_no, list_transform(
                regexp_extract_all(regexp_replace(line, '^' || chr(65279), ''), '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS a
    FROM plc_log_lines WHERE line_no >= 1
),
p AS (
    SELECT file_path, line_no, a[2] AS time_text, CASE WHEN regexp_full_match(a[2], '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(a[2], '%d.%m.%Y %H:%M:%S') END AS lt FROM s WHERE len(a) >= 2
)
SELECT file_path, line_no, time_text, CASE WHEN timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR < timezone('Europe/Paris', lt)
                  AND timezone('Europe/Paris', timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Paris', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Paris', lt) END AS time FROM p
