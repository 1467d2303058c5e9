WITH peaks AS (
    SELECT CAST(date_trunc('month', interval_start) AS DATE) AS month_start, interval_start,
           sum(kwh) AS system_kwh
    FROM current_readings
    GROUP BY interval_start
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY system_kwh DESC, interval_start) = 1
)
SELECT month_start, account_id, interval_start AS peak_start, count(*) AS meter_count,
       CAST(4 * sum(kwh) AS DOUBLE) AS load_kw, CAST(4 * system_kwh AS DOUBLE) AS system_kw,
       sum(kwh) / nullif(system_kwh, 0) AS peak_share
FROM peaks JOIN current_readings USING (interval_start) LEFT JOIN listed_meters USING (meter_id)
GROUP BY month_start, account_id, interval_start, system_kwh
