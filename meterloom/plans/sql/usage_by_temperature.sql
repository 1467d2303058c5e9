SELECT CAST(floor(avg_temp / 5) * 5 AS INT) AS band_low,
       if(isodow(usage_date) >= 6, 'weekend', 'weekday') AS day_type, count(*) AS day_count,
       count(DISTINCT d.meter_id) AS meter_count, avg(total) AS mean_kwh,
       median(CAST(total AS DOUBLE)) AS median_kwh
FROM complete_days d LEFT JOIN temperatures t ON t.meter_id = d.meter_id AND t.period_date = d.usage_date
GROUP BY ALL
