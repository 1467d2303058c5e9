SELECT d.meter_id, usage_date, CAST(total AS DOUBLE) AS total, CAST(avg_temp AS DOUBLE) AS avg_temp
FROM complete_days d JOIN temperatures t ON t.meter_id = d.meter_id AND t.period_date = d.usage_date
