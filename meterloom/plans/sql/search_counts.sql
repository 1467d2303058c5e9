WITH marked AS (
    SELECT *, usage_date = '2012-01-12' AS on_day, usage_date BETWEEN '2012-01-12' AND '2012-01-18' AS in_week,
           daypart BETWEEN 68 AND 79 AS in_evening
    FROM current_readings
), counted AS (
    SELECT count(*) AS scanned_count,
           [count(*), count(*) FILTER (on_day), count(*) FILTER (in_week),
            count(*) FILTER (on_day AND daypart = 69), count(*) FILTER (on_day AND in_evening),
            count(DISTINCT meter_id) FILTER (on_day), count(DISTINCT meter_id) FILTER (on_day),
            count(*) FILTER (in_week AND in_evening AND kwh BETWEEN 0.5 AND 2)] AS matches
    FROM marked
)
SELECT CAST(unnest(range(8)) AS INT) AS search_type, scanned_count, unnest(matches) AS matched_count FROM counted
