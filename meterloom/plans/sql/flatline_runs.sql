SELECT meter_id, min(interval_start) AS run_start, max(interval_start) + INTERVAL 15 MINUTE AS run_end,
       count(*) AS reading_count, CAST(kwh AS DOUBLE) AS kwh
FROM (
    SELECT *,
           interval_start - to_minutes(15 * row_number() OVER (PARTITION BY meter_id, kwh ORDER BY interval_start))
               AS run
    FROM current_readings
) r
GROUP BY meter_id, r.kwh, run
HAVING count(*) >= 8
