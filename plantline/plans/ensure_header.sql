-- Lines other than a line 0 equal to the declared header.
SELECT file_path, line_no, line FROM history_lines
WHERE NOT (line_no = 0 AND line = 'time,040_Kiln2_Zone1_Temp,040_Kiln2_Zone2_Temp,040_Kiln2_Zone3_Temp,040_Kiln2_Crown_Temp,040_Kiln2_Flue_Temp,040_Kiln2_Draft_Press,040_Kiln2_Gas_Flow,040_Kiln2_Air_Flow,040_Kiln2_O2_Pct,040_Kiln2_CO_ppm,040_Kiln2_Burner1_Pos,040_Kiln2_Burner2_Pos,040_Kiln2_Fan_Speed,040_Kiln2_Fan_Amps,040_Kiln2_Car_Position,040_Kiln2_Door_State,040_Kiln2_Shell_Temp,040_Kiln2_Exhaust_Temp,040_Kiln2_Ambient_Temp,040_Kiln2_Cycle_Step,040_Kiln5_Zone1_Temp,040_Kiln5_Zone2_Temp,040_Kiln5_Zone3_Temp,040_Kiln5_Crown_Temp,040_Kiln5_Flue_Temp,040_Kiln5_Draft_Press,040_Kiln5_Gas_Flow,040_Kiln5_Air_Flow,040_Kiln5_O2_Pct,040_Kiln5_CO_ppm,040_Kiln5_Burner1_Pos,040_Kiln5_Burner2_Pos,040_Kiln5_Fan_Speed,040_Kiln5_Fan_Amps,040_Kiln5_Car_Position,040_Kiln5_Door_State,040_Kiln5_Shell_Temp,040_Kiln5_Exhaust_Temp,040_Kiln5_Ambient_Temp,040_Kiln5_Cycle_Step,040_Kiln9_Zone1_Temp,040_Kiln9_Zone2_Temp,040_Kiln9_Zone3_Temp,040_Kiln9_Crown_Temp,040_Kiln9_Flue_Temp,040_Kiln9_Draft_Press,040_Kiln9_Gas_Flow,040_Kiln9_Air_Flow,040_Kiln9_O2_Pct,040_Kiln9_CO_ppm,040_Kiln9_Burner1_Pos,040_Kiln9_Burner2_Pos,040_Kiln9_Fan_Speed,040_Kiln9_Fan_Amps,040_Kiln9_Car_Position,040_Kiln9_Door_State,040_Kiln9_Shell_Temp,040_Kiln9_Exhaust_Temp,040_Kiln9_Ambient_Temp,040_Kiln9_Cycle_Step')
