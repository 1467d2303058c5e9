SELECT meter_id, usage_date, start_minute, CAST(kwh AS DOUBLE) AS kwh, read_flag
FROM current_readings
WHERE usage_date BETWEEN '2012-01-12' AND '2012-01-18'
