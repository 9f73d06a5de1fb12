-- Timed facts, once for each property of their room.
-- uses: fact_telemetry_hourly, dim_locations
SELECT *, event_hour::DATE AS event_day
FROM fact_telemetry_hourly JOIN (SELECT DISTINCT room_id, property_id FROM dim_locations) USING (room_id)
WHERE event_hour IS NOT NULL
