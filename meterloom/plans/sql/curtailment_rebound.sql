WITH periods AS (
    SELECT event_id, last_daypart - first_daypart + 1 AS dayparts, unnest(range(5)) AS weeks_back,
           event_date + to_minutes(15 * first_daypart) AS event_start
    FROM valid_events
), steps AS (
    SELECT *, unnest(range(-8, dayparts + 8)) AS step FROM periods
), measured AS (
    SELECT event_id, meter_id, dayparts,
           sum(kwh) FILTER (weeks_back = 0 AND step BETWEEN 0 AND dayparts - 1) AS actual,
           sum(kwh) FILTER (weeks_back > 0 AND step BETWEEN 0 AND dayparts - 1) / 4 AS baseline_kwh,
           avg(kwh) FILTER (weeks_back = 0 AND step < 0) - avg(kwh) FILTER (weeks_back > 0 AND step < 0) AS shift,
           sum(kwh) FILTER (weeks_back = 0 AND step >= dayparts) AS actual_after,
           sum(kwh) FILTER (weeks_back > 0 AND step >= dayparts) / 4 AS baseline_after
    FROM steps JOIN current_readings ON interval_start = event_start - to_weeks(weeks_back) + to_minutes(15 * step)
    GROUP BY event_id, meter_id, dayparts
    HAVING count(*) = 5 * (dayparts + 16)
)
SELECT event_id, meter_id, CAST(actual AS DOUBLE) AS actual_kwh, baseline_kwh, shift * dayparts AS adjustment_kwh,
       baseline_kwh + adjustment_kwh - actual AS reduction_kwh,
       actual_after - (baseline_after + shift * 8) AS rebound_kwh
FROM measured
