-- Extract rows whose varname is not like '$RT_%' (NULL names dropped too).
SELECT * FROM plc_extract WHERE varname NOT LIKE '$RT_%'
