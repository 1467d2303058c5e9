WITH report AS (
    SELECT r.*, CAST(coalesce(rounded, 0) AS DECIMAL(18, 3)) AS kwh,
           CAST(coalesce(avg_temp, -999) AS DECIMAL(18, 3)) AS degrees
    FROM report_days r
    LEFT JOIN daily d ON d.meter_id = r.meter_id AND d.usage_date = r.period_date
    LEFT JOIN listed_temperatures t ON t.meter_id = r.meter_id AND t.period_date = r.period_date
), lines AS (
    SELECT 1 AS line_no, 'DateKey, PeriodDate, Usage, AvgTemp, AccountID' AS line
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY account_id, meter_id, period_date),
           concat_ws(', ', date_key, strftime(period_date, '%Y/%m/%d'),
                     regexp_replace(CAST(kwh AS VARCHAR), '\.?0+$', ''),
                     regexp_replace(CAST(degrees AS VARCHAR), '\.?0+$', ''), account_id)
    FROM report
)
SELECT 'Usage.CSV' AS file_name, line_no,
       CAST(sum(strlen(line) + 1) OVER (ORDER BY line_no) - strlen(line) - 1 AS BIGINT) AS byte_offset, line
FROM lines
