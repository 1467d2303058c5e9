-- Every listed meter on each of the 60 days before the as-of date.
SELECT *, DATE '2012-03-01' - date_key AS period_date
FROM (SELECT *, CAST(unnest(range(1, 61)) AS INT) AS date_key FROM listed_meters)
