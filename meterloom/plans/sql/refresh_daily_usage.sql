WITH touched AS (
    SELECT meter_id, usage_date, sum(kwh) AS total, count(*) FILTER (outcome <> 'kept') AS arrived,
           if(abs(total * 1000) % 2 = 0.5, trunc(total * 1000) * 0.001, round(total, 3)) AS rounded
    FROM merged_readings
    GROUP BY meter_id, usage_date
    HAVING arrived > 0
)
SELECT meter_id, usage_date, CAST(d.rounded AS DOUBLE) AS old_kwh, CAST(t.rounded AS DOUBLE) AS new_kwh,
       CAST(t.rounded - coalesce(d.rounded, 0) AS DOUBLE) AS change_kwh, CAST(arrived AS INT) AS file_readings
FROM touched t LEFT JOIN daily d USING (meter_id, usage_date)
