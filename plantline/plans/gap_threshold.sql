-- Per entity: deltas, lower median delta and ten times it.
WITH d AS (
    SELECT entity,
           (time - lag(time) OVER (PARTITION BY entity ORDER BY time NULLS FIRST, source_file, line_no)) * 1000
               AS delta_ns
    FROM sensor_readings
)
SELECT entity, count(*) AS deltas,
       CAST(quantile_disc(delta_ns, 0.5) AS BIGINT) AS median_delta_ns,
       CAST(10 * quantile_disc(delta_ns, 0.5) AS BIGINT) AS threshold_ns
FROM d
WHERE delta_ns IS NOT NULL
GROUP BY entity
