-- uses: property_facts
WITH loads AS (
    SELECT *, round(sum(total_power_kwh) OVER (PARTITION BY property_id, event_hour), 4) AS kwh FROM property_facts
)
SELECT
    property_id,
    event_day,
    count(DISTINCT device_id) AS device_count,
    sum(total_power_kwh) AS total_kwh,
    avg(avg_temperature_c) AS mean_temperature_c,
    max(kwh) AS peak_kwh,
    first(hour_of_day::INTEGER ORDER BY kwh DESC, event_hour) FILTER (kwh IS NOT NULL) AS peak_hour
FROM loads
GROUP BY ALL
