SELECT meter_id, usage_date, total FROM daily WHERE reading_count = 96
