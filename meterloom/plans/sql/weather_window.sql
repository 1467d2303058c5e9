SELECT meter_id, account_id, period_date, CAST(avg_temp AS DOUBLE) AS avg_temp
FROM weather_rows
WHERE period_date BETWEEN '2012-01-01' AND '2012-02-29'
  AND account_id IN (SELECT account_id FROM customer_meters WHERE meter_id IS NOT NULL)
