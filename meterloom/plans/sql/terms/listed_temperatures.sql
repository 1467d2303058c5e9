SELECT meter_id, period_date, max(avg_temp) AS avg_temp
FROM weather_rows
WHERE account_id IN (SELECT account_id FROM customer_meters WHERE meter_id IS NOT NULL)
GROUP BY meter_id, period_date
