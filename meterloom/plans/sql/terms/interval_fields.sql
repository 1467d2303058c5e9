-- Archived records and delivered lines side by side, as trimmed text.
SELECT load_seq, received_at, NULL AS file_name, NULL AS line_no, NULL AS line,
       trim(meter_id, ' ') AS meter_id, trim(usage_date, ' ') AS date_text, trim(start_time, ' ') AS start_text,
       trim(end_time, ' ') AS end_text, trim(kwh, ' ') AS kwh_text, trim(read_flag, ' ') AS read_flag
FROM meter_readings
UNION ALL
SELECT NULL, NULL, file_name, line_no, line,
       trim(f[1], ' '), trim(f[2], ' '), trim(f[3], ' '), trim(f[4], ' '), trim(f[5], ' '), trim(f[6], ' ')
FROM (SELECT *, string_split(line, ',') AS f FROM interval_lines)
