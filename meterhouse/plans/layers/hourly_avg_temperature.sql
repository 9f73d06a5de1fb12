-- uses: fact_telemetry_hourly
SELECT device_id, room_id, event_hour, avg_temperature_c FROM fact_telemetry_hourly
