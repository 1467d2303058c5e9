-- Two more decimals leave room for halving twice, so both medians are exact.
WITH centred AS (
    SELECT *, median(CAST(total AS DECIMAL(28, 8))) OVER (PARTITION BY meter_id) AS middle
    FROM complete_days
    QUALIFY count(*) OVER (PARTITION BY meter_id) >= 14
), spread AS (
    SELECT *, median(CAST(abs(total - middle) AS DECIMAL(28, 8))) OVER (PARTITION BY meter_id) AS mad FROM centred
)
SELECT meter_id, usage_date, CAST(total AS DOUBLE) AS usage_kwh, CAST(middle AS DOUBLE) AS median_kwh,
       CAST(mad AS DOUBLE) AS mad_kwh, if(total > middle, 'high', 'low') AS direction
FROM spread
WHERE abs(total - middle) > 5 * mad
