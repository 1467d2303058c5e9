WITH found AS (
    SELECT r.meter_id, account_id, dayname(period_date) AS day_name, CAST(count(total) AS INT) AS days_found,
           coalesce(sum(total), 0) * 0.125 AS mean
    FROM report_days r LEFT JOIN daily d ON d.meter_id = r.meter_id AND d.usage_date = r.period_date
    WHERE date_key <= 56
    GROUP BY ALL
)
SELECT meter_id, account_id, day_name, days_found,
       CAST(if(abs(mean * 1000) % 2 = 0.5, trunc(mean * 1000) * 0.001, round(mean, 3)) AS DOUBLE) AS average_kwh
FROM found
