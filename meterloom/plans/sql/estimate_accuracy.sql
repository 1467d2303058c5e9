WITH estimates AS (
    SELECT meter_id, interval_start, arg_max(kwh, load_seq) AS estimate
    FROM valid_records
    WHERE read_flag = 'E'
    GROUP BY meter_id, interval_start
)
SELECT meter_id, count(*) AS estimated_intervals, count(kwh) AS checked_intervals, avg(estimate - kwh) AS bias_kwh,
       avg(abs(estimate - kwh)) AS mae_kwh
FROM estimates LEFT JOIN (SELECT * FROM current_readings WHERE read_flag = 'A') USING (meter_id, interval_start)
GROUP BY meter_id
