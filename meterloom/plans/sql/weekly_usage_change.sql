WITH weeks AS (
    SELECT meter_id, CAST(date_trunc('week', usage_date) AS DATE) AS week_start, sum(total) AS kwh,
           CAST(count(*) AS INT) AS days_found, first(usage_date ORDER BY total DESC, usage_date) AS highest_date
    FROM daily
    GROUP BY ALL
)
SELECT w.meter_id, w.week_start, CAST(w.kwh AS DOUBLE) AS usage_kwh, w.days_found, w.highest_date,
       CAST(p.kwh AS DOUBLE) AS previous_kwh, CASE WHEN p.kwh > 0 THEN (w.kwh - p.kwh) / p.kwh END AS change_ratio
FROM weeks w LEFT JOIN weeks p ON p.meter_id = w.meter_id AND p.week_start = w.week_start - 7
