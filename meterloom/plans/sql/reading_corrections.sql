SELECT load_seq, received_at, meter_id, usage_date, start_minute,
       CAST(lag(kwh) OVER versions AS DOUBLE) AS old_kwh, CAST(kwh AS DOUBLE) AS new_kwh,
       lag(read_flag) OVER versions AS old_flag, read_flag AS new_flag
FROM (SELECT DISTINCT * FROM valid_records)
WINDOW versions AS (PARTITION BY meter_id, usage_date, start_minute ORDER BY load_seq)
QUALIFY lag(kwh) OVER versions <> kwh OR old_flag <> new_flag
