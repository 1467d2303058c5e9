SELECT meter_id, usage_date, daypart, CAST(kwh AS DOUBLE) AS kwh, read_flag
FROM current_readings r
QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY r.kwh DESC, daypart) = 1
