-- Rows before and after removing repeated keys.
SELECT (SELECT count(*) FROM sensor_readings) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT time, signal, entity, batch FROM sensor_readings)) AS rows_after
