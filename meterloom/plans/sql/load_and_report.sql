WITH days AS (
    SELECT meter_id, usage_date AS period_date, sum(kwh) AS total, bool_or(outcome <> 'kept') AS touched,
           if(abs(total * 1000) % 2 = 0.5, trunc(total * 1000) * 0.001, round(total, 3)) AS rounded
    FROM merged_readings
    GROUP BY meter_id, usage_date
)
SELECT meter_id, account_id, date_key, period_date, CAST(coalesce(rounded, 0) AS DOUBLE) AS usage_kwh,
       CAST(coalesce(avg_temp, -999) AS DOUBLE) AS avg_temp, coalesce(touched, false) AS reloaded
FROM report_days
LEFT JOIN days USING (meter_id, period_date)
LEFT JOIN listed_temperatures USING (meter_id, period_date)
