-- Readings whose delta reaches ten times their entity's lower median delta.
WITH d AS (
    SELECT source_file, line_no, entity, time,
           (time - lag(time) OVER (PARTITION BY entity ORDER BY time NULLS FIRST, source_file, line_no)) * 1000
               AS delta_ns
    FROM sensor_readings
),
t AS (
    SELECT entity, CAST(10 * quantile_disc(delta_ns, 0.5) AS BIGINT) AS threshold_ns
    FROM d WHERE delta_ns IS NOT NULL GROUP BY entity
)
SELECT d.source_file, d.line_no, d.entity, d.time, d.delta_ns, t.threshold_ns
FROM d JOIN t ON d.entity = t.entity
WHERE d.delta_ns IS NOT NULL AND d.delta_ns >= t.threshold_ns
