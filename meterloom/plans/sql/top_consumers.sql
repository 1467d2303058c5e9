SELECT usage_date,
       CAST(row_number() OVER (PARTITION BY usage_date ORDER BY sum(kwh) DESC, meter_id) AS INT) AS place,
       meter_id, account_id, CAST(sum(kwh) AS DOUBLE) AS peak_kwh
FROM current_readings JOIN listed_meters USING (meter_id)
WHERE daypart BETWEEN 68 AND 79
GROUP BY usage_date, meter_id, account_id
QUALIFY place <= 10
