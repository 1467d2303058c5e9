-- Half-even rounding is spelled out on decimals, because round_even passes through doubles.
SELECT meter_id, usage_date, sum(kwh) AS total, CAST(count(*) AS INT) AS reading_count,
       if(abs(total * 1000) % 2 = 0.5, trunc(total * 1000) * 0.001, round(total, 3)) AS rounded
FROM current_readings
GROUP BY meter_id, usage_date
