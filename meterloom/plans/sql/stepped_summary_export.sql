WITH steps AS (
    SELECT meter_id, usage_date AS period_date, step AS date_key,
           CAST(coalesce(rounded, 0) AS DECIMAL(18, 3)) AS usage_kwh, NULL AS degrees, account_id
    FROM (
        SELECT *, DATE '2012-03-01' - 7 * step AS usage_date
        FROM (SELECT *, CAST(unnest(range(1, 61)) AS INT) AS step FROM listed_meters)
    )
    LEFT JOIN daily USING (meter_id, usage_date)
), upserted AS (
    SELECT * FROM steps
    UNION ALL
    SELECT meter_id, period_date, date_key, usage_kwh, nullif(avg_temp, -999), account_id
    FROM daily_summary ANTI JOIN steps USING (meter_id, period_date)
), fetched AS (
    SELECT meter_id, period_date, date_key, usage_kwh AS kwh, coalesce(avg_temp, degrees) AS degrees, account_id
    FROM upserted FULL JOIN (FROM listed_temperatures WHERE avg_temp IS NOT NULL) USING (meter_id, period_date)
    WHERE period_date BETWEEN '2011-01-06' AND '2012-02-29' AND meter_id IN (SELECT meter_id FROM listed_meters)
)
SELECT meter_id, period_date, date_key, CAST(kwh AS DOUBLE) AS usage_kwh, CAST(degrees AS DOUBLE) AS avg_temp,
       account_id,
       concat(last_value(date_key IGNORE NULLS) OVER so_far, ', ', strftime(period_date, '%-m/%-d/%Y'), ', ',
              regexp_replace(CAST(last_value(kwh IGNORE NULLS) OVER so_far AS VARCHAR), '\.?0+$', ''), ', ',
              coalesce(regexp_replace(CAST(degrees AS VARCHAR), '\.?0+$', ''), '-999'), ', ',
              last_value(account_id IGNORE NULLS) OVER so_far) AS line
FROM fetched
WINDOW so_far AS (PARTITION BY meter_id ORDER BY period_date)
