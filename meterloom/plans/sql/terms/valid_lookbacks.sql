SELECT * FROM lookback_requests
WHERE meter_id IS NOT NULL AND as_of_date IS NOT NULL
  AND step_count BETWEEN 1 AND 90 AND step_days BETWEEN 1 AND 366
