SELECT * FROM listed_meters WHERE meter_id IN (SELECT meter_id FROM lookback_requests)
