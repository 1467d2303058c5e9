-- With both terms, each slope is that of usage on what the other term leaves unexplained of its degrees.
WITH days AS (
    SELECT *, greatest(0, 65 - avg_temp) AS h, greatest(0, avg_temp - 65) AS c FROM weather_days
), apart AS (
    SELECT *, h - if(max(c) OVER meter > 0, regr_slope(h, c) OVER meter * c, 0) AS h_alone,
           c - if(max(h) OVER meter > 0, regr_slope(c, h) OVER meter * h, 0) AS c_alone
    FROM days
    WINDOW meter AS (PARTITION BY meter_id)
), slopes AS (
    SELECT meter_id, CASE WHEN max(h) > 0 THEN regr_slope(total, h_alone) END AS heating_slope,
           CASE WHEN max(c) > 0 THEN regr_slope(total, c_alone) END AS cooling_slope
    FROM apart
    GROUP BY meter_id
    HAVING count(*) >= 14 AND count(DISTINCT avg_temp) >= 3
), fitted AS (
    SELECT *, total - coalesce(heating_slope, 0) * h - coalesce(cooling_slope, 0) * c AS rest
    FROM days JOIN slopes USING (meter_id)
)
SELECT meter_id, CAST(count(*) AS INT) AS day_count, avg(rest) AS base_kwh, heating_slope, cooling_slope,
       CASE WHEN min(total) < max(total) THEN 1 - var_pop(rest) / var_pop(total) END AS r_squared
FROM fitted
GROUP BY meter_id, heating_slope, cooling_slope
