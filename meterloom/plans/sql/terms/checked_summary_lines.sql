SELECT *,
       CASE
           WHEN len(f) < 6 OR list_contains(f[1:6], '') THEN 'missing_field'
           WHEN NOT regexp_full_match(f[2], '(19|20)[0-9]{2}/[0-9]{2}/[0-9]{2}')
                OR try_strptime(f[2], '%Y/%m/%d') IS NULL THEN 'bad_date'
           WHEN NOT regexp_full_match(f[3], '[0-9]{1,9}') THEN 'bad_step'
           WHEN NOT regexp_full_match(f[4], '-?([0-9]{1,9}(\.[0-9]{1,3})?|\.[0-9]{1,3})') THEN 'bad_usage'
           WHEN NOT regexp_full_match(f[5], '-?([0-9]{1,9}(\.[0-9]{1,3})?|\.[0-9]{1,3})')
                OR abs(TRY_CAST(f[5] AS DECIMAL(18, 3))) >= 10000 THEN 'bad_temperature'
           WHEN NOT regexp_full_match(f[6], '[0-9]{1,18}') THEN 'bad_account'
       END AS reason
FROM (SELECT *, [trim(piece, ' ') FOR piece IN string_split(line, ',')] AS f FROM summary_lines)
