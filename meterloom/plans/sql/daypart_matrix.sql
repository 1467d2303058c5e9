SELECT meter_id, usage_date, list(CAST(kwh AS DOUBLE) ORDER BY daypart) AS kwh_by_daypart,
       string_agg(CASE WHEN read_flag IS NULL THEN '-' WHEN read_flag IN ('A', 'E') THEN read_flag ELSE 'O' END,
                  '' ORDER BY daypart) AS flags
FROM (SELECT meter_id, usage_date, unnest(range(96)) AS daypart FROM daily)
LEFT JOIN current_readings USING (meter_id, usage_date, daypart)
GROUP BY meter_id, usage_date
