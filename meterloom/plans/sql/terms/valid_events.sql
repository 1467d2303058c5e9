SELECT * FROM curtailment_events
WHERE event_date IS NOT NULL AND 0 <= first_daypart AND first_daypart <= last_daypart AND last_daypart <= 95
