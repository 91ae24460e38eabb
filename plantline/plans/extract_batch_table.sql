-- Batch markers pivoted per (entity, batch, time), first value in file order.
SELECT entity, batch, time,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'batch_start') AS batch_start,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'batch_end') AS batch_end,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'recipe_id') AS recipe_id
FROM sensor_readings
WHERE signal IN ('batch_start', 'batch_end', 'recipe_id') AND time IS NOT NULL
GROUP BY entity, batch, time
