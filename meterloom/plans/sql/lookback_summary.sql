SELECT r.meter_id, period_date, date_key, CAST(coalesce(rounded, 0) AS DOUBLE) AS usage_kwh,
       CAST(NULL AS DOUBLE) AS avg_temp, account_id
FROM report_days r LEFT JOIN daily d ON d.meter_id = r.meter_id AND d.usage_date = r.period_date
UNION ALL
SELECT meter_id, period_date, date_key, usage_kwh, nullif(avg_temp, -999), account_id
FROM daily_summary ANTI JOIN report_days USING (meter_id, period_date)
