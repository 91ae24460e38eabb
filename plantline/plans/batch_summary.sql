-- Per (entity, batch): rows, time span, duration, distinct signals, NULL values.
SELECT entity, batch, count(*) AS rows,
       min(time) AS start_time, max(time) AS end_time,
       (max(time) - min(time)) / 1000000.0 AS duration_s,
       count(DISTINCT signal) AS signals,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM sensor_readings
GROUP BY entity, batch
