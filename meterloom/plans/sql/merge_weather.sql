SELECT meter_id, period_date, date_key, CAST(usage_kwh AS DOUBLE) AS usage_kwh,
       CAST(coalesce(t.avg_temp, nullif(s.avg_temp, -999)) AS DOUBLE) AS avg_temp, account_id,
       CAST(nullif(s.avg_temp, -999) AS DOUBLE) AS old_avg_temp
FROM daily_summary s
LEFT JOIN (SELECT * FROM listed_temperatures WHERE period_date BETWEEN '2012-01-01' AND '2012-02-29') t
    USING (meter_id, period_date)
