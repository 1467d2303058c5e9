SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS missing_intervals
FROM (
    SELECT meter_id,
           lag(interval_start) OVER (PARTITION BY meter_id ORDER BY interval_start) + INTERVAL 15 MINUTE
               AS gap_start,
           interval_start AS gap_end
    FROM current_readings
)
WHERE gap_start < gap_end
