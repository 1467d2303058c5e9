WITH billed AS (
    SELECT *, isodow(usage_date) <= 5 AND daypart BETWEEN 68 AND 79 AS on_peak,
           4 * sum(kwh) OVER (PARTITION BY account_id, interval_start) AS account_kw
    FROM current_readings JOIN listed_meters USING (meter_id)
)
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month_start,
       CAST(sum(if(kwh > 0 AND on_peak, kwh, 0)) AS DOUBLE) AS peak_kwh,
       CAST(sum(if(kwh > 0 AND NOT on_peak, kwh, 0)) AS DOUBLE) AS off_peak_kwh,
       CAST(sum(if(kwh < 0, -kwh, 0)) AS DOUBLE) AS fed_in_kwh, CAST(max(account_kw) AS DOUBLE) AS demand_kw
FROM billed
GROUP BY account_id, month_start
