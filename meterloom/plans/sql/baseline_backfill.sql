SELECT d.meter_id, d.usage_date, CAST(d.total AS DOUBLE) AS usage_kwh,
       coalesce(sum(e.total) FILTER (d.usage_date - e.usage_date IN (7, 14, 21, 28)), 0) / 4 AS weekday_kwh,
       CAST(count(*) FILTER (d.usage_date - e.usage_date IN (7, 14, 21, 28)) AS INT) AS weekdays_found,
       coalesce(sum(e.total), 0) / 60 AS trailing_kwh, CAST(count(e.total) AS INT) AS trailing_days_found
FROM daily d LEFT JOIN daily e ON e.meter_id = d.meter_id AND d.usage_date - e.usage_date BETWEEN 1 AND 60
GROUP BY d.meter_id, d.usage_date, d.total
