-- Every cell of every PLC data line with the decimal-comma hook applied.
WITH s AS (
    SELECT file_path, line_no, list_transform(
                regexp_extract_all(regexp_replace(line, '^' || chr(65279), ''), '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS a FROM plc_log_lines WHERE line_no >= 1
),
c AS (
    SELECT file_path, line_no, u.pos - 1 AS position, u.x AS cell
    FROM s, LATERAL (SELECT unnest(s.a) AS x, unnest(range(1, len(s.a) + 1)) AS pos) u
)
SELECT file_path, line_no, CAST(position AS INTEGER) AS position, cell,
       CASE WHEN regexp_full_match(cell, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?')
            THEN replace(cell, ',', '.') || CASE WHEN regexp_full_match(cell, '-?\d+') THEN '.0' ELSE '' END
            ELSE cell END AS hooked
FROM c
