WITH accounts AS (
    SELECT account_id, r.period_date, count(*) AS meter_count, count(total) AS reporting_meters,
           coalesce(sum(total), 0) AS kwh, avg(avg_temp) AS avg_temp
    FROM report_days r
    LEFT JOIN daily d ON d.meter_id = r.meter_id AND d.usage_date = r.period_date
    LEFT JOIN temperatures t ON t.meter_id = r.meter_id AND t.period_date = r.period_date
    GROUP BY account_id, r.period_date
)
SELECT account_id, period_date, meter_count, reporting_meters,
       CAST(if(abs(kwh * 1000) % 2 = 0.5, trunc(kwh * 1000) * 0.001, round(kwh, 3)) AS DOUBLE) AS usage_kwh,
       avg_temp
FROM accounts
