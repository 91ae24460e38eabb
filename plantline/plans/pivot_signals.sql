-- Wide table: first value in file order of each signal per (time, entity, batch).
SELECT time, entity, batch,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'temp_zone1') AS temp_zone1,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'temp_zone2') AS temp_zone2,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'melt_pressure') AS melt_pressure,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'screw_rpm') AS screw_rpm,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'motor_current') AS motor_current,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'torque') AS torque,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'vacuum') AS vacuum,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'cooling_flow') AS cooling_flow,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'line_speed') AS line_speed,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'die_temp') AS die_temp,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'batch_start') AS batch_start,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'batch_end') AS batch_end,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'recipe_id') AS recipe_id,
       first(value ORDER BY source_file, line_no) FILTER (WHERE signal = 'operator_shift') AS operator_shift
FROM sensor_readings
GROUP BY time, entity, batch
