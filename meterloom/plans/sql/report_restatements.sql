WITH known_then AS (
    SELECT * FROM valid_records
    WHERE received_at < '2012-03-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date, start_minute ORDER BY load_seq DESC) = 1
), reported AS (
    SELECT meter_id, usage_date, sum(kwh) AS total,
           if(abs(total * 1000) % 2 = 0.5, trunc(total * 1000) * 0.001, round(total, 3)) AS rounded
    FROM known_then
    GROUP BY meter_id, usage_date
)
SELECT meter_id, account_id, usage_date AS period_date, CAST(coalesce(r.rounded, 0) AS DOUBLE) AS reported_kwh,
       CAST(d.rounded AS DOUBLE) AS final_kwh, CAST(d.rounded - coalesce(r.rounded, 0) AS DOUBLE) AS change_kwh
FROM daily d JOIN listed_meters USING (meter_id) LEFT JOIN reported r USING (meter_id, usage_date)
WHERE usage_date BETWEEN '2012-01-01' AND '2012-02-29' AND change_kwh <> 0
