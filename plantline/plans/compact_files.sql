-- Whole files packed in path order; a part closes after passing 1000000 bytes.
WITH RECURSIVE f AS (
    SELECT row_number() OVER (ORDER BY file_path) AS i, file_path, hb, db
    FROM (SELECT file_path,
                 max(CASE WHEN line_no = 0 THEN strlen(replace(line, chr(65279), '')) END) AS hb,
                 coalesce(sum(CASE WHEN line_no >= 1 THEN strlen(line) END), 0) AS db
          FROM plc_log_lines GROUP BY file_path)
),
r(i, file_path, part, total) AS (
    SELECT i, file_path, 1, hb + db FROM f WHERE i = 1
    UNION ALL
    SELECT f.i, f.file_path,
           CASE WHEN r.total > 1000000 THEN r.part + 1 ELSE r.part END,
           CASE WHEN r.total > 1000000 THEN f.hb + f.db ELSE r.total + f.db END
    FROM r JOIN f ON f.i = r.i + 1
)
SELECT file_path, CAST(part AS INTEGER) AS part FROM r
