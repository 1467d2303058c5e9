SELECT *,
       concat(date_key, ', ', strftime(period_date, '%Y/%m/%d'), ', ',
              regexp_replace(CAST(usage_kwh AS VARCHAR), '\.?0+$', ''), ', ',
              coalesce(regexp_replace(CAST(avg_temp AS VARCHAR), '\.?0+$', ''), '-999'), ', ', account_id) AS line
FROM daily_summary
WHERE period_date BETWEEN '2012-01-01' AND '2012-02-29' AND account_id IS NOT NULL
