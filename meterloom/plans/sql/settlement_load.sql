WITH hours AS (
    SELECT meter_id, usage_date, daypart // 4 AS hour_of_day, sum(kwh) AS kwh FROM current_readings GROUP BY ALL
), shares AS (
    SELECT usage_date, hour_of_day, sum(kwh) / sum(total) AS share
    FROM hours JOIN complete_days USING (meter_id, usage_date)
    GROUP BY ALL
    HAVING sum(total) > 0
), meter_hours AS (
    SELECT meter_id, r.account_id, period_date AS usage_date, CAST(unnest(range(24)) AS INT) AS hour_of_day,
           total IS NOT NULL AS metered, usage_kwh
    FROM report_days r
    LEFT JOIN daily_summary USING (meter_id, period_date)
    LEFT JOIN (SELECT meter_id, usage_date AS period_date, total FROM daily) USING (meter_id, period_date)
    WHERE total IS NOT NULL OR usage_kwh IS NOT NULL
)
SELECT account_id, usage_date, hour_of_day,
       count(*) FILTER (metered) AS metered_meters, count(*) FILTER (NOT metered) AS profiled_meters,
       CAST(coalesce(sum(kwh), 0) AS DOUBLE) AS metered_kwh,
       coalesce(sum(usage_kwh) FILTER (NOT metered), 0) * coalesce(max(share), 1 / 24) AS profiled_kwh
FROM meter_hours
LEFT JOIN hours USING (meter_id, usage_date, hour_of_day)
LEFT JOIN shares USING (usage_date, hour_of_day)
GROUP BY account_id, usage_date, hour_of_day
