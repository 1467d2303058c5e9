WITH found AS (
    SELECT m.meter_id, account_id, CAST(count(total) AS INT) AS days_found, coalesce(sum(total), 0) * 0.25 AS mean
    FROM listed_meters m
    LEFT JOIN daily d ON d.meter_id = m.meter_id AND DATE '2012-03-01' - usage_date IN (7, 14, 21, 28)
    GROUP BY m.meter_id, account_id
)
SELECT meter_id, account_id, DATE '2012-03-01' AS as_of_date, 'Thursday' AS day_name, days_found,
       CAST(if(abs(mean * 1000) % 2 = 0.5, trunc(mean * 1000) * 0.001, round(mean, 3)) AS DOUBLE) AS average_kwh
FROM found
