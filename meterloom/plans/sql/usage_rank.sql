WITH means AS (
    SELECT meter_id, CAST(count(*) AS INT) AS day_count, CAST(sum(total) * 1000000 AS HUGEINT) AS micro,
           count(*) * 1000 AS unit,
           sign(micro) * ((2 * abs(micro) + unit) // (2 * unit) - if(2 * abs(micro) % (4 * unit) = unit, 1, 0))
               AS mean_wh
    FROM complete_days
    WHERE usage_date BETWEEN '2012-01-01' AND '2012-02-29'
    GROUP BY meter_id
)
SELECT meter_id, day_count, mean_wh / 1000 AS mean_kwh, rank() OVER (ORDER BY mean_wh DESC) AS usage_rank,
       (rank() OVER (ORDER BY mean_wh) - 1) / count(*) OVER () AS share_below,
       sum(mean_wh) OVER (ORDER BY mean_wh DESC) / nullif(sum(mean_wh) OVER (), 0) AS cumulative_share
FROM means
