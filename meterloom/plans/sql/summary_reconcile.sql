SELECT meter_id, period_date, CAST(usage_kwh AS DOUBLE) AS stored_kwh, CAST(rounded AS DOUBLE) AS readings_kwh,
       CAST(coalesce(rounded, 0) - coalesce(usage_kwh, 0) AS DOUBLE) AS difference_kwh,
       CASE
           WHEN rounded IS NOT NULL AND usage_kwh IS NULL THEN 'missing'
           WHEN rounded IS NULL AND usage_kwh <> 0 THEN 'no_readings'
           WHEN rounded <> usage_kwh THEN 'differs'
       END AS problem
FROM daily_summary
FULL JOIN (SELECT meter_id, usage_date AS period_date, rounded FROM daily) USING (meter_id, period_date)
WHERE period_date BETWEEN '2012-01-01' AND '2012-02-29' AND problem IS NOT NULL
