-- Text before the first comma read as an Amsterdam month-first time, in UTC.
WITH t AS (
    SELECT file_path, line_no, split_part(line, ',', 1) AS time_text FROM history_lines
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
                 THEN try_strptime(time_text, '%m/%d/%Y %H:%M:%S') END AS lt FROM t
)
SELECT file_path, line_no, time_text, CASE WHEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
                       < timezone('Europe/Amsterdam', lt)
                  AND timezone('Europe/Amsterdam', timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Amsterdam', lt) END AS time FROM p
