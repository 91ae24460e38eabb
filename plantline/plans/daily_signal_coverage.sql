-- Readings per (entity, signal, UTC day).
SELECT entity, signal, CAST(make_timestamp(time) AS DATE) AS day,
       count(*) AS rows, min(time) AS first_time, max(time) AS last_time
FROM sensor_readings
WHERE time IS NOT NULL
GROUP BY entity, signal, CAST(make_timestamp(time) AS DATE)
