WITH chosen AS (
    SELECT e.period_date AS event_date, e.meter_id, e.avg_temp, d.total, abs(t.avg_temp - e.avg_temp) AS gap
    FROM temperatures e
    JOIN complete_days d ON d.meter_id = e.meter_id AND e.period_date - d.usage_date BETWEEN 1 AND 60
    JOIN temperatures t ON t.meter_id = d.meter_id AND t.period_date = d.usage_date
    WHERE e.period_date IN (SELECT v.event_date FROM valid_events v)
      AND d.usage_date NOT IN (SELECT v.event_date FROM valid_events v)
    QUALIFY row_number() OVER (PARTITION BY e.period_date, e.meter_id ORDER BY gap, d.usage_date DESC) <= 4
)
SELECT event_date, c.meter_id, CAST(avg_temp AS DOUBLE) AS avg_temp, sum(c.total) / 4 AS baseline_kwh,
       CAST(max(gap) AS DOUBLE) AS max_temp_gap, CAST(d.total AS DOUBLE) AS actual_kwh
FROM chosen c LEFT JOIN daily d ON d.meter_id = c.meter_id AND d.usage_date = c.event_date
GROUP BY event_date, c.meter_id, c.avg_temp, d.total
HAVING count(*) = 4
