SELECT row_number() OVER (ORDER BY account_id, meter_id) AS list_position, account_id, meter_id,
       account_id = max(account_id) OVER (PARTITION BY meter_id) AS holds_meter
FROM (SELECT DISTINCT * FROM customer_meters WHERE meter_id IS NOT NULL AND account_id IS NOT NULL)
