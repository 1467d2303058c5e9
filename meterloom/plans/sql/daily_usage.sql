SELECT meter_id, usage_date, CAST(rounded AS DOUBLE) AS usage_kwh, reading_count FROM daily
