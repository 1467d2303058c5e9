WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY kwh, daypart) AS from_lowest,
           row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY kwh DESC, daypart) AS from_highest
    FROM current_readings
)
SELECT request_id, meter_id, usage_date, start_minute, CAST(kwh AS DOUBLE) AS kwh
FROM search_requests JOIN placed r USING (meter_id)
WHERE CASE search_type
          WHEN 1 THEN usage_date = first_date
          WHEN 2 THEN usage_date BETWEEN first_date AND last_date
          WHEN 3 THEN usage_date = first_date AND daypart = first_daypart
          WHEN 4 THEN usage_date = first_date AND daypart BETWEEN first_daypart AND last_daypart
          WHEN 5 THEN usage_date = first_date AND from_lowest = 1
          WHEN 6 THEN usage_date = first_date AND from_highest = 1
          WHEN 7 THEN usage_date BETWEEN first_date AND last_date
                      AND daypart BETWEEN first_daypart AND last_daypart AND r.kwh BETWEEN kwh_low AND kwh_high
      END
