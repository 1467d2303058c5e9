SELECT meter_id,
       if(usage_date < '2012-01-01', date_trunc('hour', interval_start), interval_start) AS period_start,
       if(usage_date < '2012-01-01', 'archive', 'live') AS tier,
       CAST(sum(kwh) AS DOUBLE) AS kwh, CAST(max(kwh) AS DOUBLE) AS max_kwh, CAST(count(*) AS INT) AS reading_count,
       CAST(count(*) FILTER (read_flag = 'E') AS INT) AS estimated_count
FROM current_readings
GROUP BY ALL
