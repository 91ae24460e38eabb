-- Cells after the first of each line; 'null' and empty become NULL.
SELECT file_path, line_no, CAST(pos - 1 AS INTEGER) AS position,
       CASE WHEN cell IN ('null', '') THEN NULL ELSE cell END AS value
FROM (SELECT file_path, line_no, unnest(string_split(line, ',')) AS cell,
             unnest(range(1, len(string_split(line, ',')) + 1)) AS pos
      FROM history_lines)
WHERE pos >= 2
