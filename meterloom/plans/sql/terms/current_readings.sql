SELECT * FROM valid_records
QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date, start_minute ORDER BY load_seq DESC) = 1
