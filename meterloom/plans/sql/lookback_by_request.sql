WITH steps AS (
    SELECT *, CAST(unnest(range(1, step_count + 1)) AS INT) AS date_key FROM valid_lookbacks
), found AS (
    SELECT s.*, as_of_date - date_key * step_days AS period_date, coalesce(rounded, 0) AS rounded,
           CAST(sum(coalesce(total, 0)) OVER (PARTITION BY request_id) * 1000000 AS HUGEINT) AS micro,
           step_count * 1000 AS unit
    FROM steps s LEFT JOIN daily d ON d.meter_id = s.meter_id AND d.usage_date = as_of_date - date_key * step_days
)
SELECT request_id, date_key, meter_id, period_date, CAST(rounded AS DOUBLE) AS usage_kwh,
       sign(micro) * ((2 * abs(micro) + unit) // (2 * unit) - if(2 * abs(micro) % (4 * unit) = unit, 1, 0)) / 1000
           AS average_kwh
FROM found
