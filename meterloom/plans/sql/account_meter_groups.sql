WITH RECURSIVE listings AS (
    SELECT DISTINCT * FROM customer_meters WHERE meter_id IS NOT NULL AND account_id IS NOT NULL
), reachable(account_id, other) AS (
    SELECT account_id, account_id FROM listings
    UNION
    SELECT r.account_id, b.account_id
    FROM reachable r JOIN listings a ON a.account_id = r.other JOIN listings b ON b.meter_id = a.meter_id
), members AS (
    SELECT account_id, min(other) AS group_id, count(*) AS group_accounts FROM reachable GROUP BY account_id
), held AS (
    SELECT group_id, count(DISTINCT meter_id) AS group_meters,
           CAST(coalesce(sum(total), 0) AS DOUBLE) AS group_kwh
    FROM (SELECT DISTINCT group_id, meter_id FROM members JOIN listings USING (account_id))
    LEFT JOIN daily USING (meter_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN held USING (group_id)
