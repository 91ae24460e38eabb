-- Every extract row with the machine of its file stem (NULL when unknown).
WITH m AS (
    SELECT stem, upper(substr(e, 1, 1)) || lower(substr(e, 2)) AS entity
    FROM (SELECT lower(fichier) AS stem, arg_max(plc, line_no) AS e FROM entity_map GROUP BY lower(fichier))
)
SELECT x.filename, x.varname, x.varvalue, x.timestring, x.timestring_tz, m.entity
FROM plc_extract x
LEFT JOIN m ON m.stem = lower(regexp_extract(x.filename, '^(.*)_', 1))
