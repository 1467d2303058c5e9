SELECT file_name, count(*) AS lines_read,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND c.read_flag = 'A') AS actual_count,
       count(*) FILTER (reason IS NULL AND c.read_flag = 'E') AS estimated_count,
       count(*) FILTER (reason IS NULL AND c.read_flag NOT IN ('A', 'E')) AS other_count,
       count(f.kwh) AS stored_count
FROM checked_records c LEFT JOIN file_readings f USING (file_name, line_no)
WHERE file_name IS NOT NULL
GROUP BY file_name
