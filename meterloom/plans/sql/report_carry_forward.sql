WITH filled AS (
    SELECT meter_id, period_date, date_key, usage_kwh, account_id,
           coalesce(t.avg_temp, s.avg_temp, -999) AS degrees,
           last_value(date_key IGNORE NULLS) OVER so_far AS last_key,
           last_value(usage_kwh IGNORE NULLS) OVER so_far AS last_kwh,
           last_value(account_id IGNORE NULLS) OVER so_far AS last_account
    FROM daily_summary s FULL JOIN temperatures t USING (meter_id, period_date)
    WHERE period_date BETWEEN '2012-01-01' AND '2012-02-29'
    WINDOW so_far AS (PARTITION BY meter_id ORDER BY period_date)
)
SELECT meter_id, period_date, last_key AS date_key, CAST(last_kwh AS DOUBLE) AS usage_kwh,
       CAST(degrees AS DOUBLE) AS avg_temp, last_account AS account_id,
       (f.date_key, f.usage_kwh, f.account_id) IS DISTINCT FROM (last_key, last_kwh, last_account) AS carried
FROM filled f
