-- uses: dim_locations, dim_devices, fact_telemetry_hourly
SELECT count(location) AS locations, count(device) AS devices, count(fact) AS facts
FROM (
    SELECT 1 AS location FROM dim_locations
    UNION ALL BY NAME SELECT 1 AS device FROM dim_devices
    UNION ALL BY NAME SELECT 1 AS fact FROM fact_telemetry_hourly
)
