-- uses: fact_telemetry_hourly, dim_locations
SELECT
    property_type,
    dayofweek(local_time)::INTEGER AS local_weekday,
    hour(local_time)::INTEGER AS local_hour,
    count(*) AS fact_count,
    avg(total_power_kwh) AS mean_kwh,
    avg(avg_temperature_c) AS mean_temperature_c,
    avg((motion_triggered_count > 0)::INTEGER) AS motion_share
FROM (SELECT *, timezone('Europe/London', timezone('UTC', event_hour)) AS local_time FROM fact_telemetry_hourly)
JOIN (SELECT DISTINCT room_id, property_type FROM dim_locations) USING (room_id)
WHERE event_hour IS NOT NULL
GROUP BY ALL
