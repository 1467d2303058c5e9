WITH hours AS (
    SELECT meter_id, CAST(date_trunc('month', usage_date) AS DATE) AS month_start, interval_start,
           sum(kwh) OVER next_hour AS kw, count(*) OVER next_hour AS readings,
           4 * avg(kwh) OVER (PARTITION BY meter_id, month_start) AS mean_kw
    FROM current_readings
    WINDOW next_hour AS (PARTITION BY meter_id ORDER BY interval_start
                         RANGE BETWEEN CURRENT ROW AND INTERVAL 45 MINUTE FOLLOWING)
)
SELECT meter_id, month_start, interval_start AS peak_start, CAST(kw AS DOUBLE) AS peak_kw, mean_kw,
       CASE WHEN kw > 0 THEN mean_kw / kw END AS load_factor
FROM hours
WHERE readings = 4
QUALIFY row_number() OVER (PARTITION BY meter_id, month_start ORDER BY kw DESC, interval_start) = 1
