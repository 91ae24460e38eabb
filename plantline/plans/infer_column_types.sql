-- Per file and column: the highest type any non-empty hooked cell takes.
WITH s AS (
    SELECT file_path, line_no, list_transform(
                regexp_extract_all(regexp_replace(line, '^' || chr(65279), ''), '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS a FROM plc_log_lines
),
hd AS (SELECT file_path, a AS h FROM s WHERE line_no = 0),
cells AS (
    SELECT s.file_path, u.pos - 1 AS position, u.x AS raw
    FROM s JOIN hd ON hd.file_path = s.file_path,
         LATERAL (SELECT unnest(s.a) AS x, unnest(range(1, len(s.a) + 1)) AS pos) u
    WHERE s.line_no >= 1 AND len(s.a) = len(hd.h) AND u.x <> ''
),
hooked AS (
    SELECT file_path, position,
           CASE WHEN regexp_full_match(raw, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?')
                THEN replace(raw, ',', '.') || CASE WHEN regexp_full_match(raw, '-?\d+') THEN '.0' ELSE '' END
                ELSE raw END AS c
    FROM cells
),
ranked AS (
    SELECT file_path, position,
           CASE WHEN regexp_full_match(c, '-?(\d+\.\d+([Ee][+-]?\d+)?|\d+[Ee][+-]?\d+)') THEN
                     CASE WHEN length(ltrim(regexp_replace(regexp_replace(c, '[Ee].*$', ''), '[-.]', '', 'g'), '0')) <= 6
                               AND abs(TRY_CAST(c AS DOUBLE)) <= 3.4028235e38 THEN 6 ELSE 7 END
                WHEN regexp_full_match(c, '-?\d+') THEN
                     CASE WHEN TRY_CAST(c AS BIGINT) BETWEEN -32768 AND 32767 THEN 3
                          WHEN TRY_CAST(c AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN 4
                          WHEN TRY_CAST(c AS BIGINT) IS NOT NULL THEN 5 ELSE 7 END
                WHEN c IN ('true', 'false') THEN 2
                WHEN regexp_full_match(c, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}')
                     AND try_strptime(c, '%d.%m.%Y %H:%M:%S') IS NOT NULL THEN 1
                ELSE 0 END AS r
    FROM hooked
),
votes AS (
    SELECT file_path, position, max(r) AS top, max(CASE WHEN r BETWEEN 3 AND 5 THEN 1 ELSE 0 END) AS has_int
    FROM ranked GROUP BY file_path, position
),
cols AS (
    SELECT hd.file_path, u.pos - 1 AS position, u.name AS "column"
    FROM hd, LATERAL (SELECT unnest(hd.h) AS name, unnest(range(1, len(hd.h) + 1)) AS pos) u
)
SELECT cols.file_path, cols."column", CAST(cols.position AS INTEGER) AS position,
       CASE WHEN votes.top IS NULL THEN 'string'
            ELSE ['string', 'timestamp', 'boolean', 'smallint', 'int', 'bigint', 'float', 'double'][votes.top + 1] END AS type
FROM cols LEFT JOIN votes ON votes.file_path = cols.file_path AND votes.position = cols.position
