WITH usual AS (
    SELECT meter_id, start_minute, if(count(*) >= 7, median(CAST(kwh AS DECIMAL(24, 7))), NULL) AS middle,
           max(max(abs(kwh))) OVER (PARTITION BY meter_id) AS largest
    FROM current_readings
    GROUP BY meter_id, start_minute
), verdicts AS (
    SELECT meter_id, usage_date, sum(kwh) AS delivered, if(count(middle) = count(*), sum(middle), NULL) AS expected,
           CASE WHEN expected IS NULL THEN 'unchecked'
                WHEN max(abs(kwh)) > 2 * max(largest) THEN 'spike'
                WHEN expected > 0 AND delivered > 2 * expected THEN 'high'
                WHEN expected > 0 AND 2 * delivered < expected THEN 'low'
                ELSE 'passed' END AS verdict
    FROM file_readings LEFT JOIN usual USING (meter_id, start_minute)
    GROUP BY meter_id, usage_date
)
SELECT meter_id, usage_date, CAST(delivered AS DOUBLE) AS delivered_kwh, CAST(expected AS DOUBLE) AS expected_kwh,
       verdict, CAST(if(verdict IN ('passed', 'unchecked'), merged, total) AS DOUBLE) AS stored_kwh
FROM verdicts
JOIN (SELECT meter_id, usage_date, sum(kwh) AS merged FROM merged_readings GROUP BY ALL) USING (meter_id, usage_date)
LEFT JOIN daily USING (meter_id, usage_date)
