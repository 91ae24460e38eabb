-- The whole table as one series: rows whose delta reaches ten times the lower median.
WITH d AS (
    SELECT source_file, line_no, entity, time,
           (time - lag(time) OVER (ORDER BY time, source_file, line_no)) * 1000 AS delta_ns
    FROM sensor_readings
    WHERE time IS NOT NULL
),
t AS (SELECT CAST(10 * quantile_disc(delta_ns, 0.5) AS BIGINT) AS threshold_ns FROM d WHERE delta_ns IS NOT NULL)
SELECT d.source_file, d.line_no, d.entity, d.time, d.delta_ns
FROM d, t
WHERE d.delta_ns IS NOT NULL AND d.delta_ns >= t.threshold_ns
