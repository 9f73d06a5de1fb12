-- uses: fact_telemetry_hourly
SELECT device_id, room_id, event_hour, motion_triggered_count FROM fact_telemetry_hourly
