WITH earlier AS (
    SELECT meter_id, daypart, count(*) AS days, sum(kwh) AS total
    FROM current_readings
    WHERE DATE '2012-03-01' - usage_date IN (7, 14, 21, 28)
    GROUP BY ALL
), grid AS (
    SELECT meter_id, CAST(unnest(range(96)) AS INT) AS daypart FROM (SELECT DISTINCT meter_id FROM earlier)
)
SELECT meter_id, daypart, CAST(coalesce(days, 0) AS INT) AS days_found, coalesce(total, 0) / 4 AS baseline_kwh,
       CAST(kwh AS DOUBLE) AS actual_kwh
FROM grid
LEFT JOIN earlier USING (meter_id, daypart)
LEFT JOIN (SELECT * FROM current_readings WHERE usage_date = '2012-03-01') USING (meter_id, daypart)
