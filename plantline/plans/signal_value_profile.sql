-- Per (entity, signal): rows, NULL values, value range and mean, time span.
SELECT entity, signal,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       min(time) AS first_time, max(time) AS last_time
FROM sensor_readings
GROUP BY entity, signal
