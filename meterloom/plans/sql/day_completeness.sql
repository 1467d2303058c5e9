SELECT d.meter_id, period_date, CAST(count(*) FILTER (read_flag = 'A') AS INT) AS actual_count,
       CAST(count(*) FILTER (read_flag = 'E') AS INT) AS estimated_count,
       CAST(count(*) FILTER (read_flag NOT IN ('A', 'E')) AS INT) AS other_count,
       CAST(96 - count(kwh) AS INT) AS missing_count,
       CASE count(kwh) WHEN 0 THEN 'none' WHEN 96 THEN 'complete' ELSE 'partial' END AS status
FROM report_days d LEFT JOIN current_readings r ON r.meter_id = d.meter_id AND r.usage_date = d.period_date
GROUP BY d.meter_id, period_date
