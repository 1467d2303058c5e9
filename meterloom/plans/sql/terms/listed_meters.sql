SELECT meter_id, max(account_id) AS account_id
FROM customer_meters
WHERE meter_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY meter_id
