WITH gaps AS (
    SELECT meter_id, interval_start, kwh AS first_kwh, lead(kwh) OVER in_order AS last_kwh,
           date_diff('minute', interval_start, lead(interval_start) OVER in_order) // 15 - 1 AS n
    FROM current_readings
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY interval_start)
), missing AS (
    SELECT *, interval_start + to_minutes(15 * i) AS moment
    FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM gaps WHERE n BETWEEN 1 AND 672)
), fills AS (
    SELECT meter_id, moment, first_kwh + (last_kwh - first_kwh) * i / (n + 1) AS kwh, 'linear' AS fill_rule
    FROM missing
    WHERE n <= 8
    UNION ALL
    SELECT meter_id, moment, avg(kwh), 'weekday'
    FROM (
        SELECT meter_id, moment, moment - to_days(unnest([7, 14, 21, 28])) AS interval_start
        FROM missing
        WHERE n > 8
    )
    JOIN current_readings USING (meter_id, interval_start)
    GROUP BY meter_id, moment
)
SELECT meter_id, CAST(moment AS DATE) AS usage_date,
       CAST(hour(moment) * 4 + minute(moment) // 15 AS INT) AS daypart, kwh, fill_rule
FROM fills
