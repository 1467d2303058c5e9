SELECT request_id, meter_id, period_date, date_key, CAST(usage_kwh AS DOUBLE) AS usage_kwh,
       CAST(nullif(avg_temp, -999) AS DOUBLE) AS avg_temp, account_id
FROM valid_lookbacks JOIN daily_summary USING (meter_id)
WHERE as_of_date - period_date BETWEEN 1 AND CAST(step_count AS BIGINT) * step_days
