SELECT meter_id, account_id, CAST(try_strptime(date_string, '%Y/%m/%d') AS DATE) AS period_date,
       nullif(avg_temp, -999) AS avg_temp
FROM customer_weather
WHERE regexp_full_match(date_string, '(19|20)[0-9]{2}/[0-9]{2}/[0-9]{2}') AND period_date IS NOT NULL
