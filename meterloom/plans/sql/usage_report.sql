WITH report AS (
    SELECT r.*, CAST(coalesce(rounded, 0) AS DECIMAL(18, 3)) AS kwh,
           CAST(coalesce(avg_temp, -999) AS DECIMAL(18, 3)) AS degrees
    FROM report_days r
    LEFT JOIN daily d ON d.meter_id = r.meter_id AND d.usage_date = r.period_date
    LEFT JOIN listed_temperatures t ON t.meter_id = r.meter_id AND t.period_date = r.period_date
)
SELECT meter_id, account_id, date_key, period_date, CAST(kwh AS DOUBLE) AS usage_kwh,
       CAST(degrees AS DOUBLE) AS avg_temp,
       concat_ws(', ', date_key, strftime(period_date, '%Y/%m/%d'),
                 regexp_replace(CAST(kwh AS VARCHAR), '\.?0+$', ''),
                 regexp_replace(CAST(degrees AS VARCHAR), '\.?0+$', ''), account_id) AS line
FROM report
