-- uses: energy_readings, device_homes, clean_tariffs
WITH rates AS (
    SELECT nullif(compact_postcode{postal_code}, '') AS postcode, effective_from, max(rate_per_kwh) AS rate
    FROM clean_tariffs
    WHERE rate_per_kwh IS NOT NULL AND effective_from IS NOT NULL
    GROUP BY ALL
),
used AS (SELECT *, compact_postcode{postal_code} AS postcode FROM energy_readings JOIN device_homes USING (device_id))
SELECT
    property_id,
    event_day,
    sum(metric_value) AS total_kwh,
    coalesce(sum(metric_value) FILTER (rate IS NULL), 0) AS unpriced_kwh,
    sum(metric_value * rate) AS cost
FROM used ASOF LEFT JOIN rates ON used.postcode = rates.postcode AND used."timestamp" >= rates.effective_from
GROUP BY ALL
