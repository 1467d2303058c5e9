SELECT usage_date, daypart, count(*) AS meter_count, CAST(4 * sum(kwh) AS DOUBLE) AS load_kw,
       rank() OVER (ORDER BY sum(kwh) DESC) AS duration_rank
FROM current_readings
GROUP BY usage_date, daypart
