SELECT * FROM typed_records
WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date, start_minute
                           ORDER BY file_name DESC, line_no DESC) = 1
