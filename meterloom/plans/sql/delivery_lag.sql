WITH lags AS (
    SELECT usage_date,
           date_diff('minute', interval_start, date_trunc('minute', min(received_at))) - 15 AS minutes
    FROM valid_records
    GROUP BY meter_id, usage_date, interval_start
)
SELECT usage_date, count(*) AS reading_count,
       list_sort(list(minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(minutes))[(95 * count(*) + 99) // 100] AS p95_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (minutes > 2880) AS late_count
FROM lags
GROUP BY usage_date
