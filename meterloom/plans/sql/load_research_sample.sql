WITH means AS (
    SELECT meter_id, CAST(sum(total) * 1000000 AS HUGEINT) AS micro, count(*) * 1000 AS unit,
           sign(micro) * ((2 * abs(micro) + unit) // (2 * unit) - if(2 * abs(micro) % (4 * unit) = unit, 1, 0))
               / 1000 AS mean_kwh,
           CASE WHEN mean_kwh < 20 THEN 1 WHEN mean_kwh < 50 THEN 2 WHEN mean_kwh < 100 THEN 3 ELSE 4 END AS stratum
    FROM complete_days
    GROUP BY meter_id
)
SELECT meter_id, stratum, mean_kwh, count(*) OVER peers / ceil(count(*) OVER peers / 10) AS weight
FROM means
WINDOW peers AS (PARTITION BY stratum)
QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY sha256(meter_id)) <= ceil(count(*) OVER peers / 10)
