SELECT account_id, count(DISTINCT meter_id) AS meter_count, count(*) AS line_count,
       CAST(strlen('DateKey, PeriodDate, Usage, AvgTemp, AccountID') + 1 + sum(strlen(line) + 1) AS BIGINT)
           AS byte_count,
       min(period_date) AS first_date, max(period_date) AS last_date
FROM exported_lines
GROUP BY account_id
