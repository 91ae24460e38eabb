-- Nanoseconds since the entity's previous reading in (time NULLS FIRST, file) order.
SELECT source_file, line_no, entity, time,
       (time - lag(time) OVER (PARTITION BY entity ORDER BY time NULLS FIRST, source_file, line_no)) * 1000
           AS delta_ns
FROM sensor_readings
