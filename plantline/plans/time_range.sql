-- Earliest and latest time of the extract.
SELECT min(timestring_tz) AS min_date, max(timestring_tz) AS max_date FROM plc_extract
