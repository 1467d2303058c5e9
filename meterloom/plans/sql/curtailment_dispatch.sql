WITH cuts AS (
    -- In thousandths of a kW, rounded half-even on whole numbers.
    SELECT meter_id, CAST(sum(kwh * if(usage_date = event_date, -4, 1)) * 1000000 AS HUGEINT) AS excess,
           (last_daypart - first_daypart + 1) * 1000 AS divisor,
           sign(excess) * ((abs(excess) + divisor // 2 - 1 + abs(excess) // divisor % 2) // divisor) AS cut
    FROM (SELECT *, event_date - unnest([0, 7, 14, 21, 28]) AS usage_date FROM valid_events)
    JOIN current_readings USING (usage_date)
    WHERE daypart BETWEEN first_daypart AND last_daypart
    GROUP BY event_id, meter_id, first_daypart, last_daypart
    HAVING count(*) = 5 * (last_daypart - first_daypart + 1)
), proven AS (
    SELECT meter_id, CAST(count(*) AS INT) AS events_measured, median(CAST(cut AS DECIMAL(20, 1))) * 0.001 AS kw,
           (SELECT max(kwh) * 0.12 FROM (SELECT sum(kwh) AS kwh FROM current_readings GROUP BY interval_start)) AS target
    FROM cuts
    GROUP BY meter_id
)
SELECT meter_id, account_id, events_measured, CAST(kw AS DOUBLE) AS expected_kw, row_number() OVER calls AS call_order,
       CAST(sum(kw) OVER calls AS DOUBLE) AS cumulative_kw, CAST(target AS DOUBLE) AS target_kw,
       kw > 0 AND sum(kw) OVER calls - kw < target AS called
FROM proven JOIN listed_meters USING (meter_id)
WINDOW calls AS (ORDER BY kw DESC, meter_id)
