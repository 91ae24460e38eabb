-- The extract as quoted comma lines plus one header line.
SELECT '"filename","varname","varvalue","timestring","timestring_tz"' AS line
UNION ALL
SELECT concat_ws(',',
    coalesce('"' || replace(filename, '"', '""') || '"', ''),
    coalesce('"' || replace(varname, '"', '""') || '"', ''),
    coalesce('"' || replace(varvalue, '"', '""') || '"', ''),
    coalesce('"' || replace(timestring, '"', '""') || '"', ''),
    coalesce('"' || strftime(timezone('UTC', timestring_tz), '%Y-%m-%dT%H:%M:%SZ') || '"', ''))
FROM plc_extract
