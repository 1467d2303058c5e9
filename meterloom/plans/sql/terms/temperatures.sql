SELECT meter_id, period_date, max(avg_temp) AS avg_temp
FROM weather_rows
WHERE meter_id IS NOT NULL AND avg_temp IS NOT NULL
GROUP BY meter_id, period_date
