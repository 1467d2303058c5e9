SELECT meter_id, kwh IS NOT NULL AS has_readings, account_id IS NOT NULL AS is_listed,
       days IS NOT NULL AS has_weather, CAST(kwh AS DOUBLE) AS total_kwh
FROM (SELECT meter_id, sum(total) AS kwh FROM daily GROUP BY meter_id)
FULL JOIN listed_meters USING (meter_id)
FULL JOIN (SELECT meter_id, count(*) AS days FROM temperatures GROUP BY meter_id) USING (meter_id)
WHERE NOT (has_readings AND is_listed AND has_weather)
