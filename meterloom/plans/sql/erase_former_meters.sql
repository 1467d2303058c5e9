SELECT meter_id,
       coalesce(had_account, false) AND listed_meters.account_id IS NULL AS former,
       if(former, coalesce(readings, 0), 0) AS readings_erased,
       if(former, coalesce(summaries, 0), 0) AS summaries_erased,
       if(former, 0, coalesce(readings, 0)) AS readings_left,
       if(former, 0, coalesce(summaries, 0)) AS summaries_left,
       CAST(if(former, 0, coalesce(energy, 0)) AS DOUBLE) AS kwh_left
FROM (SELECT meter_id, count(*) AS readings, sum(kwh) AS energy FROM current_readings GROUP BY meter_id)
FULL JOIN (
    SELECT meter_id, count(DISTINCT period_date) AS summaries, count(account_id) > 0 AS had_account
    FROM daily_summary GROUP BY meter_id
) USING (meter_id)
LEFT JOIN listed_meters USING (meter_id)
