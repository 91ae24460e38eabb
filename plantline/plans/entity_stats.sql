-- Per entity: rows and the times of the first and last timed rows in file order.
SELECT entity, count(*) AS rows,
       arg_min(time, (source_file, line_no)) FILTER (WHERE time IS NOT NULL) AS first_time,
       arg_max(time, (source_file, line_no)) FILTER (WHERE time IS NOT NULL) AS last_time
FROM sensor_readings
GROUP BY entity
