SELECT *,
       CASE
           WHEN (meter_id <> '' AND date_text <> '' AND start_text <> '' AND end_text <> ''
                 AND kwh_text <> '' AND read_flag <> '') IS NOT TRUE THEN 'missing_field'
           WHEN NOT regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
                OR try_strptime(date_text, '%m/%d/%Y') IS NULL THEN 'bad_date'
           WHEN NOT regexp_full_match(start_text, '([01]?[0-9]|2[0-3]):(00|15|30|45)')
                OR NOT regexp_full_match(end_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]|24:00') THEN 'bad_time'
           WHEN NOT regexp_full_match(kwh_text, '-?([0-9]{1,9}(\.[0-9]{1,6})?|\.[0-9]{1,6})') THEN 'bad_kwh'
       END AS reason
FROM interval_fields
