-- Deltas between 20% and 80% of one hour, both ends included.
WITH d AS (
    SELECT source_file, line_no, entity, time,
           (time - lag(time) OVER (PARTITION BY entity ORDER BY time NULLS FIRST, source_file, line_no)) * 1000
               AS delta_ns
    FROM sensor_readings
)
SELECT source_file, line_no, entity, time, delta_ns
FROM d
WHERE delta_ns IS NOT NULL AND delta_ns >= 0.2 * 3600000000000 AND delta_ns <= 0.8 * 3600000000000
