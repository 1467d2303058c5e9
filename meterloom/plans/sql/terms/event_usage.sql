SELECT event_id, meter_id,
       sum(kwh) FILTER (usage_date = event_date) AS actual,
       CAST(count(*) FILTER (usage_date = event_date) AS INT) AS event_readings,
       coalesce(sum(kwh) FILTER (usage_date < event_date), 0) * 0.25 AS baseline,
       CAST(count(*) FILTER (usage_date < event_date) AS INT) AS baseline_readings,
       count(*) = 5 * (last_daypart - first_daypart + 1) AS fully_metered
FROM (SELECT *, event_date - unnest([0, 7, 14, 21, 28]) AS usage_date FROM valid_events)
JOIN current_readings USING (usage_date)
WHERE daypart BETWEEN first_daypart AND last_daypart
GROUP BY event_id, meter_id, first_daypart, last_daypart
