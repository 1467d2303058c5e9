WITH cells AS (
    SELECT meter_id, usage_date, daypart, 4 * CAST(kwh AS DOUBLE) AS kw,
           CAST(EXISTS (FROM valid_events
                        WHERE event_date = usage_date AND daypart BETWEEN first_daypart AND last_daypart) AS INT) AS cut
    FROM current_readings SEMI JOIN complete_days USING (meter_id, usage_date)
    WHERE isodow(usage_date) <= 5
), days AS (
    SELECT meter_id, usage_date, sum(cut) AS intervals FROM cells GROUP BY ALL
), meters AS (
    SELECT meter_id, CAST(count(*) AS INT) AS day_count, list(usage_date) AS dates,
           CAST(count(*) FILTER (intervals BETWEEN 1 AND 95) AS INT) AS event_days
    FROM days
    GROUP BY meter_id
    HAVING event_days >= 3 AND count(*) FILTER (intervals = 0) >= 10
), fits AS (
    -- One fit without each day, and one without none. Both effects are taken off the curtailment indicator.
    SELECT meter_id, left_out, -sum(rest * kw) / sum(rest * rest) AS impact
    FROM (
        SELECT *, cut - avg(cut) OVER (PARTITION BY meter_id, left_out, usage_date)
                      - avg(cut) OVER (PARTITION BY meter_id, left_out, daypart)
                      + avg(cut) OVER (PARTITION BY meter_id, left_out) AS rest
        FROM cells JOIN (SELECT meter_id, unnest(list_append(dates, NULL)) AS left_out FROM meters) USING (meter_id)
        WHERE usage_date IS DISTINCT FROM left_out
    )
    GROUP BY ALL
), estimates AS (
    SELECT meter_id, max(impact) FILTER (left_out IS NULL) AS estimate,
           stddev_pop(impact) FILTER (left_out IS NOT NULL) * sqrt(count(left_out) - 1) AS error
    FROM fits
    GROUP BY meter_id
)
SELECT meter_id, day_count, event_days, if(abs(estimate) < 1e-6, 0, estimate) AS impact_kw,
       if(error < 1e-6, 0, error) AS std_error_kw, estimate - 2 * error > 0.001 AS responds
FROM meters JOIN estimates USING (meter_id)
