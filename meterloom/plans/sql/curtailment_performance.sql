SELECT event_id, meter_id, CAST(actual AS DOUBLE) AS actual_kwh, event_readings,
       CAST(baseline AS DOUBLE) AS baseline_kwh, baseline_readings,
       CAST(baseline - actual AS DOUBLE) AS reduction_kwh, fully_metered
FROM event_usage
WHERE event_readings > 0
