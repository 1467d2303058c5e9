SELECT meter_id, usage_date, start_minute, end_minute, interval_start, CAST(kwh AS DOUBLE) AS kwh,
       read_flag, load_seq
FROM current_readings
