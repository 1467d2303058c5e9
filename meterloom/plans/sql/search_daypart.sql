SELECT meter_id, usage_date, start_minute, CAST(kwh AS DOUBLE) AS kwh, read_flag
FROM current_readings
WHERE usage_date = '2012-01-12' AND daypart = 69
