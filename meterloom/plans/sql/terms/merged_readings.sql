SELECT meter_id, usage_date, start_minute, coalesce(f.end_minute, c.end_minute) AS end_minute,
       coalesce(f.kwh, c.kwh) AS kwh, coalesce(f.read_flag, c.read_flag) AS read_flag,
       CASE WHEN f.kwh IS NULL THEN 'kept' WHEN c.kwh IS NULL THEN 'added' ELSE 'replaced' END AS outcome
FROM current_readings c FULL JOIN file_readings f USING (meter_id, usage_date, start_minute)
