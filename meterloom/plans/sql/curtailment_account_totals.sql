SELECT event_id, account_id, count(*) AS meter_count, CAST(sum(actual) AS DOUBLE) AS actual_kwh,
       CAST(sum(baseline) AS DOUBLE) AS baseline_kwh, CAST(sum(baseline - actual) AS DOUBLE) AS reduction_kwh,
       rank() OVER (PARTITION BY event_id ORDER BY sum(baseline - actual) DESC) AS reduction_rank,
       CAST(sum(sum(baseline - actual)) OVER (PARTITION BY event_id) AS DOUBLE) AS event_reduction_kwh
FROM event_usage JOIN listed_meters USING (meter_id)
WHERE fully_metered
GROUP BY event_id, account_id
