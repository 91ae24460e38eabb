-- Rows, non-NULL values and their share per kiln and signal.
WITH l AS (
    SELECT file_path, line_no, line, string_split(line, ',') AS a
    FROM history_lines
    WHERE NOT (line_no = 0 AND line = 'time,040_Kiln2_Zone1_Temp,040_Kiln2_Zone2_Temp,040_Kiln2_Zone3_Temp,040_Kiln2_Crown_Temp,040_Kiln2_Flue_Temp,040_Kiln2_Draft_Press,040_Kiln2_Gas_Flow,040_Kiln2_Air_Flow,040_Kiln2_O2_Pct,040_Kiln2_CO_ppm,040_Kiln2_Burner1_Pos,040_Kiln2_Burner2_Pos,040_Kiln2_Fan_Speed,040_Kiln2_Fan_Amps,040_Kiln2_Car_Position,040_Kiln2_Door_State,040_Kiln2_Shell_Temp,040_Kiln2_Exhaust_Temp,040_Kiln2_Ambient_Temp,040_Kiln2_Cycle_Step,040_Kiln5_Zone1_Temp,040_Kiln5_Zone2_Temp,040_Kiln5_Zone3_Temp,040_Kiln5_Crown_Temp,040_Kiln5_Flue_Temp,040_Kiln5_Draft_Press,040_Kiln5_Gas_Flow,040_Kiln5_Air_Flow,040_Kiln5_O2_Pct,040_Kiln5_CO_ppm,040_Kiln5_Burner1_Pos,040_Kiln5_Burner2_Pos,040_Kiln5_Fan_Speed,040_Kiln5_Fan_Amps,040_Kiln5_Car_Position,040_Kiln5_Door_State,040_Kiln5_Shell_Temp,040_Kiln5_Exhaust_Temp,040_Kiln5_Ambient_Temp,040_Kiln5_Cycle_Step,040_Kiln9_Zone1_Temp,040_Kiln9_Zone2_Temp,040_Kiln9_Zone3_Temp,040_Kiln9_Crown_Temp,040_Kiln9_Flue_Temp,040_Kiln9_Draft_Press,040_Kiln9_Gas_Flow,040_Kiln9_Air_Flow,040_Kiln9_O2_Pct,040_Kiln9_CO_ppm,040_Kiln9_Burner1_Pos,040_Kiln9_Burner2_Pos,040_Kiln9_Fan_Speed,040_Kiln9_Fan_Amps,040_Kiln9_Car_Position,040_Kiln9_Door_State,040_Kiln9_Shell_Temp,040_Kiln9_Exhaust_Temp,040_Kiln9_Ambient_Temp,040_Kiln9_Cycle_Step')
),
p AS (
    SELECT *, CASE WHEN regexp_full_match(a[1], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
                 THEN try_strptime(a[1], '%m/%d/%Y %H:%M:%S') END AS lt
    FROM l
),
j AS (
    SELECT *,
           CASE WHEN len(a) <> 61 THEN 'field_count'
                WHEN lt IS NULL THEN 'bad_time'
                WHEN len(list_filter(a[2:], lambda x: x <> 'null' AND x <> '' AND NOT regexp_full_match(x, '-?\d+([.,]\d+)?([Ee][+-]0?\d+)?'))) > 0
                     THEN 'bad_value'
           END AS reason
    FROM p
),
kilns AS (
    SELECT file_path, line_no, CASE WHEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
                       < timezone('Europe/Amsterdam', lt)
                  AND timezone('Europe/Amsterdam', timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Amsterdam', lt) END AS time,
           'Kiln2' AS entity,
           CASE WHEN a[2] IN ('null', '') THEN NULL ELSE CAST(replace(a[2], ',', '.') AS DOUBLE) END AS Zone1_Temp,
           CASE WHEN a[3] IN ('null', '') THEN NULL ELSE CAST(replace(a[3], ',', '.') AS DOUBLE) END AS Zone2_Temp,
           CASE WHEN a[4] IN ('null', '') THEN NULL ELSE CAST(replace(a[4], ',', '.') AS DOUBLE) END AS Zone3_Temp,
           CASE WHEN a[5] IN ('null', '') THEN NULL ELSE CAST(replace(a[5], ',', '.') AS DOUBLE) END AS Crown_Temp,
           CASE WHEN a[6] IN ('null', '') THEN NULL ELSE CAST(replace(a[6], ',', '.') AS DOUBLE) END AS Flue_Temp,
           CASE WHEN a[7] IN ('null', '') THEN NULL ELSE CAST(replace(a[7], ',', '.') AS DOUBLE) END AS Draft_Press,
           CASE WHEN a[8] IN ('null', '') THEN NULL ELSE CAST(replace(a[8], ',', '.') AS DOUBLE) END AS Gas_Flow,
           CASE WHEN a[9] IN ('null', '') THEN NULL ELSE CAST(replace(a[9], ',', '.') AS DOUBLE) END AS Air_Flow,
           CASE WHEN a[10] IN ('null', '') THEN NULL ELSE CAST(replace(a[10], ',', '.') AS DOUBLE) END AS O2_Pct,
           CASE WHEN a[11] IN ('null', '') THEN NULL ELSE CAST(replace(a[11], ',', '.') AS DOUBLE) END AS CO_ppm,
           CASE WHEN a[12] IN ('null', '') THEN NULL ELSE CAST(replace(a[12], ',', '.') AS DOUBLE) END AS Burner1_Pos,
           CASE WHEN a[13] IN ('null', '') THEN NULL ELSE CAST(replace(a[13], ',', '.') AS DOUBLE) END AS Burner2_Pos,
           CASE WHEN a[14] IN ('null', '') THEN NULL ELSE CAST(replace(a[14], ',', '.') AS DOUBLE) END AS Fan_Speed,
           CASE WHEN a[15] IN ('null', '') THEN NULL ELSE CAST(replace(a[15], ',', '.') AS DOUBLE) END AS Fan_Amps,
           CASE WHEN a[16] IN ('null', '') THEN NULL ELSE CAST(replace(a[16], ',', '.') AS DOUBLE) END AS Car_Position,
           CASE WHEN a[17] IN ('null', '') THEN NULL ELSE CAST(replace(a[17], ',', '.') AS DOUBLE) END AS Door_State,
           CASE WHEN a[18] IN ('null', '') THEN NULL ELSE CAST(replace(a[18], ',', '.') AS DOUBLE) END AS Shell_Temp,
           CASE WHEN a[19] IN ('null', '') THEN NULL ELSE CAST(replace(a[19], ',', '.') AS DOUBLE) END AS Exhaust_Temp,
           CASE WHEN a[20] IN ('null', '') THEN NULL ELSE CAST(replace(a[20], ',', '.') AS DOUBLE) END AS Ambient_Temp,
           CASE WHEN a[21] IN ('null', '') THEN NULL ELSE CAST(replace(a[21], ',', '.') AS DOUBLE) END AS Cycle_Step
    FROM j WHERE reason IS NULL
UNION ALL
    SELECT file_path, line_no, CASE WHEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
                       < timezone('Europe/Amsterdam', lt)
                  AND timezone('Europe/Amsterdam', timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Amsterdam', lt) END AS time,
           'Kiln5' AS entity,
           CASE WHEN a[22] IN ('null', '') THEN NULL ELSE CAST(replace(a[22], ',', '.') AS DOUBLE) END AS Zone1_Temp,
           CASE WHEN a[23] IN ('null', '') THEN NULL ELSE CAST(replace(a[23], ',', '.') AS DOUBLE) END AS Zone2_Temp,
           CASE WHEN a[24] IN ('null', '') THEN NULL ELSE CAST(replace(a[24], ',', '.') AS DOUBLE) END AS Zone3_Temp,
           CASE WHEN a[25] IN ('null', '') THEN NULL ELSE CAST(replace(a[25], ',', '.') AS DOUBLE) END AS Crown_Temp,
           CASE WHEN a[26] IN ('null', '') THEN NULL ELSE CAST(replace(a[26], ',', '.') AS DOUBLE) END AS Flue_Temp,
           CASE WHEN a[27] IN ('null', '') THEN NULL ELSE CAST(replace(a[27], ',', '.') AS DOUBLE) END AS Draft_Press,
           CASE WHEN a[28] IN ('null', '') THEN NULL ELSE CAST(replace(a[28], ',', '.') AS DOUBLE) END AS Gas_Flow,
           CASE WHEN a[29] IN ('null', '') THEN NULL ELSE CAST(replace(a[29], ',', '.') AS DOUBLE) END AS Air_Flow,
           CASE WHEN a[30] IN ('null', '') THEN NULL ELSE CAST(replace(a[30], ',', '.') AS DOUBLE) END AS O2_Pct,
           CASE WHEN a[31] IN ('null', '') THEN NULL ELSE CAST(replace(a[31], ',', '.') AS DOUBLE) END AS CO_ppm,
           CASE WHEN a[32] IN ('null', '') THEN NULL ELSE CAST(replace(a[32], ',', '.') AS DOUBLE) END AS Burner1_Pos,
           CASE WHEN a[33] IN ('null', '') THEN NULL ELSE CAST(replace(a[33], ',', '.') AS DOUBLE) END AS Burner2_Pos,
           CASE WHEN a[34] IN ('null', '') THEN NULL ELSE CAST(replace(a[34], ',', '.') AS DOUBLE) END AS Fan_Speed,
           CASE WHEN a[35] IN ('null', '') THEN NULL ELSE CAST(replace(a[35], ',', '.') AS DOUBLE) END AS Fan_Amps,
           CASE WHEN a[36] IN ('null', '') THEN NULL ELSE CAST(replace(a[36], ',', '.') AS DOUBLE) END AS Car_Position,
           CASE WHEN a[37] IN ('null', '') THEN NULL ELSE CAST(replace(a[37], ',', '.') AS DOUBLE) END AS Door_State,
           CASE WHEN a[38] IN ('null', '') THEN NULL ELSE CAST(replace(a[38], ',', '.') AS DOUBLE) END AS Shell_Temp,
           CASE WHEN a[39] IN ('null', '') THEN NULL ELSE CAST(replace(a[39], ',', '.') AS DOUBLE) END AS Exhaust_Temp,
           CASE WHEN a[40] IN ('null', '') THEN NULL ELSE CAST(replace(a[40], ',', '.') AS DOUBLE) END AS Ambient_Temp,
           CASE WHEN a[41] IN ('null', '') THEN NULL ELSE CAST(replace(a[41], ',', '.') AS DOUBLE) END AS Cycle_Step
    FROM j WHERE reason IS NULL
UNION ALL
    SELECT file_path, line_no, CASE WHEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
                       < timezone('Europe/Amsterdam', lt)
                  AND timezone('Europe/Amsterdam', timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR) = lt
             THEN timezone('Europe/Amsterdam', lt - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
             ELSE timezone('Europe/Amsterdam', lt) END AS time,
           'Kiln9' AS entity,
           CASE WHEN a[42] IN ('null', '') THEN NULL ELSE CAST(replace(a[42], ',', '.') AS DOUBLE) END AS Zone1_Temp,
           CASE WHEN a[43] IN ('null', '') THEN NULL ELSE CAST(replace(a[43], ',', '.') AS DOUBLE) END AS Zone2_Temp,
           CASE WHEN a[44] IN ('null', '') THEN NULL ELSE CAST(replace(a[44], ',', '.') AS DOUBLE) END AS Zone3_Temp,
           CASE WHEN a[45] IN ('null', '') THEN NULL ELSE CAST(replace(a[45], ',', '.') AS DOUBLE) END AS Crown_Temp,
           CASE WHEN a[46] IN ('null', '') THEN NULL ELSE CAST(replace(a[46], ',', '.') AS DOUBLE) END AS Flue_Temp,
           CASE WHEN a[47] IN ('null', '') THEN NULL ELSE CAST(replace(a[47], ',', '.') AS DOUBLE) END AS Draft_Press,
           CASE WHEN a[48] IN ('null', '') THEN NULL ELSE CAST(replace(a[48], ',', '.') AS DOUBLE) END AS Gas_Flow,
           CASE WHEN a[49] IN ('null', '') THEN NULL ELSE CAST(replace(a[49], ',', '.') AS DOUBLE) END AS Air_Flow,
           CASE WHEN a[50] IN ('null', '') THEN NULL ELSE CAST(replace(a[50], ',', '.') AS DOUBLE) END AS O2_Pct,
           CASE WHEN a[51] IN ('null', '') THEN NULL ELSE CAST(replace(a[51], ',', '.') AS DOUBLE) END AS CO_ppm,
           CASE WHEN a[52] IN ('null', '') THEN NULL ELSE CAST(replace(a[52], ',', '.') AS DOUBLE) END AS Burner1_Pos,
           CASE WHEN a[53] IN ('null', '') THEN NULL ELSE CAST(replace(a[53], ',', '.') AS DOUBLE) END AS Burner2_Pos,
           CASE WHEN a[54] IN ('null', '') THEN NULL ELSE CAST(replace(a[54], ',', '.') AS DOUBLE) END AS Fan_Speed,
           CASE WHEN a[55] IN ('null', '') THEN NULL ELSE CAST(replace(a[55], ',', '.') AS DOUBLE) END AS Fan_Amps,
           CASE WHEN a[56] IN ('null', '') THEN NULL ELSE CAST(replace(a[56], ',', '.') AS DOUBLE) END AS Car_Position,
           CASE WHEN a[57] IN ('null', '') THEN NULL ELSE CAST(replace(a[57], ',', '.') AS DOUBLE) END AS Door_State,
           CASE WHEN a[58] IN ('null', '') THEN NULL ELSE CAST(replace(a[58], ',', '.') AS DOUBLE) END AS Shell_Temp,
           CASE WHEN a[59] IN ('null', '') THEN NULL ELSE CAST(replace(a[59], ',', '.') AS DOUBLE) END AS Exhaust_Temp,
           CASE WHEN a[60] IN ('null', '') THEN NULL ELSE CAST(replace(a[60], ',', '.') AS DOUBLE) END AS Ambient_Temp,
           CASE WHEN a[61] IN ('null', '') THEN NULL ELSE CAST(replace(a[61], ',', '.') AS DOUBLE) END AS Cycle_Step
    FROM j WHERE reason IS NULL
)
SELECT entity, 'Zone1_Temp' AS signal, count(*) AS rows, count(Zone1_Temp) AS non_null, count(Zone1_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Zone2_Temp' AS signal, count(*) AS rows, count(Zone2_Temp) AS non_null, count(Zone2_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Zone3_Temp' AS signal, count(*) AS rows, count(Zone3_Temp) AS non_null, count(Zone3_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Crown_Temp' AS signal, count(*) AS rows, count(Crown_Temp) AS non_null, count(Crown_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Flue_Temp' AS signal, count(*) AS rows, count(Flue_Temp) AS non_null, count(Flue_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Draft_Press' AS signal, count(*) AS rows, count(Draft_Press) AS non_null, count(Draft_Press) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Gas_Flow' AS signal, count(*) AS rows, count(Gas_Flow) AS non_null, count(Gas_Flow) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Air_Flow' AS signal, count(*) AS rows, count(Air_Flow) AS non_null, count(Air_Flow) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'O2_Pct' AS signal, count(*) AS rows, count(O2_Pct) AS non_null, count(O2_Pct) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'CO_ppm' AS signal, count(*) AS rows, count(CO_ppm) AS non_null, count(CO_ppm) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Burner1_Pos' AS signal, count(*) AS rows, count(Burner1_Pos) AS non_null, count(Burner1_Pos) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Burner2_Pos' AS signal, count(*) AS rows, count(Burner2_Pos) AS non_null, count(Burner2_Pos) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Fan_Speed' AS signal, count(*) AS rows, count(Fan_Speed) AS non_null, count(Fan_Speed) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Fan_Amps' AS signal, count(*) AS rows, count(Fan_Amps) AS non_null, count(Fan_Amps) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Car_Position' AS signal, count(*) AS rows, count(Car_Position) AS non_null, count(Car_Position) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Door_State' AS signal, count(*) AS rows, count(Door_State) AS non_null, count(Door_State) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Shell_Temp' AS signal, count(*) AS rows, count(Shell_Temp) AS non_null, count(Shell_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Exhaust_Temp' AS signal, count(*) AS rows, count(Exhaust_Temp) AS non_null, count(Exhaust_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Ambient_Temp' AS signal, count(*) AS rows, count(Ambient_Temp) AS non_null, count(Ambient_Temp) / count(*) AS share FROM kilns GROUP BY entity
UNION ALL
SELECT entity, 'Cycle_Step' AS signal, count(*) AS rows, count(Cycle_Step) AS non_null, count(Cycle_Step) / count(*) AS share FROM kilns GROUP BY entity
