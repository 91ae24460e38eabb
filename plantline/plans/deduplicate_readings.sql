-- First row in file order per (time, signal, entity, batch).
SELECT time, signal, entity, value, batch, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY time, signal, entity, batch
                                   ORDER BY source_file, line_no) AS rn
      FROM sensor_readings)
WHERE rn = 1
