SELECT meter_id, d.period_date, t.period_date AS source_date, CAST(avg_temp AS DOUBLE) AS avg_temp
FROM report_days d LEFT JOIN temperatures t USING (meter_id)
QUALIFY row_number() OVER (PARTITION BY meter_id, d.period_date
                           ORDER BY abs(t.period_date - d.period_date), t.period_date) = 1
