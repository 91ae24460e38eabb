-- Mapped, non-status extract rows after the cutoff, values read with a point.
WITH m AS (
    SELECT stem, upper(substr(e, 1, 1)) || lower(substr(e, 2)) AS entity
    FROM (SELECT lower(fichier) AS stem, arg_max(plc, line_no) AS e FROM entity_map GROUP BY lower(fichier))
)
SELECT m.entity AS Entity, x.varname AS VarName, x.timestring_tz AS TimeString,
       TRY_CAST(replace(x.varvalue, ',', '.') AS DOUBLE) AS VarValue
FROM plc_extract x
JOIN m ON m.stem = lower(regexp_extract(x.filename, '^(.*)_', 1))
WHERE x.varname NOT LIKE '$RT_%' AND x.timestring > '2023-11-01 00:00:00'
