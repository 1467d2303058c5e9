WITH trials AS (
    SELECT *, greatest(0, balance_point - avg_temp) AS h
    FROM (SELECT *, CAST(unnest(range(50, 71)) AS INT) AS balance_point FROM weather_days)
), lines AS (
    SELECT meter_id, balance_point, regr_intercept(total, h) AS base_kwh, regr_slope(total, h) AS heating_slope
    FROM trials
    GROUP BY meter_id, balance_point
    HAVING count(*) >= 14 AND min(h) < max(h)
), best AS (
    SELECT meter_id, balance_point, base_kwh, heating_slope, CAST(count(*) AS INT) AS day_count,
           sum((total - base_kwh - heating_slope * h) ** 2) AS squares
    FROM trials JOIN lines USING (meter_id, balance_point)
    GROUP BY meter_id, balance_point, base_kwh, heating_slope
    QUALIFY squares <= 1.000001 * min(squares) OVER (PARTITION BY meter_id) + 0.000001
)
SELECT meter_id, day_count, balance_point, base_kwh, heating_slope, sqrt(squares / day_count) AS rmse_kwh
FROM best
QUALIFY balance_point = min(balance_point) OVER (PARTITION BY meter_id)
