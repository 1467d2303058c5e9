SELECT meter_id, if(isodow(usage_date) >= 6, 'weekend', 'weekday') AS day_type, daypart,
       count(*) AS reading_count, avg(kwh) AS mean_kwh, median(CAST(kwh AS DOUBLE)) AS median_kwh,
       CAST(max(kwh) AS DOUBLE) AS max_kwh
FROM current_readings
GROUP BY ALL
