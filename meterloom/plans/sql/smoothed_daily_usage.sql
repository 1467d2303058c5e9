WITH RECURSIVE days AS MATERIALIZED (
    SELECT meter_id, usage_date, CAST(total AS DOUBLE) AS usage_kwh, isodow(usage_date) AS weekday,
           row_number() OVER (PARTITION BY meter_id ORDER BY usage_date) AS step
    FROM complete_days
), smoothed(meter_id, step, expected_kwh, level_kwh, offsets) AS (
    SELECT meter_id, step, usage_kwh, usage_kwh, CAST([0, 0, 0, 0, 0, 0, 0] AS DOUBLE[]) FROM days WHERE step = 1
    UNION ALL
    SELECT meter_id, step, expected, level_kwh + 0.3 * (usage_kwh - expected),
           [offsets[i] + if(i = weekday, 0.1 * (usage_kwh - expected), 0) FOR i IN range(1, 8)]
    FROM (
        SELECT d.*, level_kwh, offsets, level_kwh + offsets[weekday] AS expected
        FROM smoothed s JOIN days d ON d.meter_id = s.meter_id AND d.step = s.step + 1
    )
)
SELECT meter_id, usage_date, usage_kwh, expected_kwh, level_kwh FROM days JOIN smoothed USING (meter_id, step)
