-- uses: fact_telemetry_hourly, typed_rooms
SELECT
    property_id,
    hvac_zone_id,
    event_hour,
    count(*) AS room_count,
    min(degrees) AS coldest_c,
    max(degrees) AS warmest_c,
    avg(degrees) AS mean_c
FROM (SELECT room_id, event_hour, avg(avg_temperature_c) AS degrees FROM fact_telemetry_hourly GROUP BY ALL)
JOIN typed_rooms USING (room_id)
WHERE is_least AND property_id IS NOT NULL AND hvac_zone_id IS NOT NULL
    AND event_hour IS NOT NULL AND degrees IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
