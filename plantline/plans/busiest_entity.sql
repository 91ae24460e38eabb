-- The entity with most rows; ties go to the one seen first in file order.
SELECT entity, rows
FROM (SELECT entity, count(*) AS rows, min((source_file, line_no)) AS first_seen
      FROM sensor_readings GROUP BY entity)
ORDER BY rows DESC, first_seen
LIMIT 1
