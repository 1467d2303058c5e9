SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY period_date) AS INT) AS line_no, line
FROM exported_lines
