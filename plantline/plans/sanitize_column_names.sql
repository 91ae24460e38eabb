-- No column name of the extract holds a parenthesis or a space.
SELECT * FROM plc_extract
