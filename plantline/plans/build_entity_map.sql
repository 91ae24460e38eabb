-- Lower-cased stem to machine; the largest line_no decides; first letter upper.
SELECT stem, upper(substr(e, 1, 1)) || lower(substr(e, 2)) AS entity
    FROM (SELECT lower(fichier) AS stem, arg_max(plc, line_no) AS e FROM entity_map GROUP BY lower(fichier))
