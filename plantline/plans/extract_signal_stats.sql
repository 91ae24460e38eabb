-- Per (entity, varname) of non-status rows: time span, rows, distinct files.
WITH m AS (
    SELECT stem, upper(substr(e, 1, 1)) || lower(substr(e, 2)) AS entity
    FROM (SELECT lower(fichier) AS stem, arg_max(plc, line_no) AS e FROM entity_map GROUP BY lower(fichier))
),
a AS (
    SELECT x.*, m.entity
    FROM plc_extract x
    LEFT JOIN m ON m.stem = lower(regexp_extract(x.filename, '^(.*)_', 1))
)
SELECT entity, varname, min(timestring_tz) AS start, max(timestring_tz) AS "end",
       count(*) AS count, count(DISTINCT filename) AS files
FROM a
WHERE varname NOT LIKE '$RT_%'
GROUP BY entity, varname
