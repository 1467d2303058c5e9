SELECT * REPLACE (CAST(kwh AS DOUBLE) AS kwh) FROM merged_readings
