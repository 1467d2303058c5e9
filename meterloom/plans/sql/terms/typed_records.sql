SELECT load_seq, received_at, file_name, line_no, meter_id, read_flag,
       CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) AS usage_date,
       TRY_CAST(split_part(start_text, ':', 1) AS INT) * 60
           + TRY_CAST(split_part(start_text, ':', 2) AS INT) AS start_minute,
       coalesce(nullif(TRY_CAST(split_part(end_text, ':', 1) AS INT) * 60
                       + TRY_CAST(split_part(end_text, ':', 2) AS INT), 0), 1440) AS end_minute,
       TRY_CAST(kwh_text AS DECIMAL(24, 6)) AS kwh,
       start_minute // 15 AS daypart,
       usage_date + to_minutes(start_minute) AS interval_start
FROM checked_records
WHERE reason IS NULL
