WITH trials AS (
    SELECT *, unnest([4, 8, 5, 10]) AS step_count, unnest([7, 7, 1, 1]) AS step_days FROM complete_days
), tested AS (
    SELECT d.meter_id, step_count, step_days, (sum(e.total) - step_count * d.total) / step_count AS miss
    FROM trials d JOIN complete_days e USING (meter_id)
    WHERE d.usage_date - e.usage_date BETWEEN 1 AND step_count * step_days
      AND (d.usage_date - e.usage_date) % step_days = 0
    GROUP BY d.meter_id, d.usage_date, d.total, step_count, step_days
    HAVING count(*) = step_count
)
SELECT meter_id, step_count, step_days, CAST(count(*) AS INT) AS days_tested, avg(miss) AS bias_kwh,
       avg(abs(miss)) AS mae_kwh, sqrt(avg(miss * miss)) AS rmse_kwh
FROM tested
GROUP BY ALL
