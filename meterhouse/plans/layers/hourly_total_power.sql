-- uses: fact_telemetry_hourly
SELECT device_id, room_id, event_hour, total_power_kwh FROM fact_telemetry_hourly
