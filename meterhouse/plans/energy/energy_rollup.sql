-- uses: fact_telemetry_hourly, dim_locations
SELECT
    grouping(city) = 0 AS by_city,
    grouping(property_type) = 0 AS by_type,
    grouping(device_model) = 0 AS by_model,
    city,
    property_type,
    device_model,
    count(*) AS entry_count,
    count(DISTINCT device_id) AS device_count,
    sum(total_power_kwh) AS total_kwh,
    avg(avg_temperature_c) AS mean_temperature_c
FROM fact_telemetry_hourly
JOIN (SELECT DISTINCT room_id, city, property_type FROM dim_locations) USING (room_id)
JOIN (SELECT DISTINCT device_id, device_model FROM stg_devices) USING (device_id)
GROUP BY CUBE (city, property_type, device_model)
HAVING count(*) > 0
