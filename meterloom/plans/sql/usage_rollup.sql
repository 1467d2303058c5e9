SELECT CASE grouping(month_start, account_id, meter_id)
           WHEN 0 THEN 'meter' WHEN 1 THEN 'account' WHEN 3 THEN 'month' ELSE 'total'
       END AS grain,
       month_start, account_id, meter_id, CAST(sum(kwh) AS DOUBLE) AS usage_kwh,
       CAST(coalesce(sum(kwh) FILTER (read_flag = 'E'), 0) AS DOUBLE) AS estimated_kwh,
       count(DISTINCT meter_id) AS meter_count
FROM (SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS month_start FROM current_readings)
JOIN listed_meters USING (meter_id)
GROUP BY ROLLUP (month_start, account_id, meter_id)
HAVING count(*) > 0
