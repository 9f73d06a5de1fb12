-- uses: clean_telemetry
SELECT reading_id, device_id, room_id, "timestamp", metric_type, metric_value, unit_of_measure
FROM clean_telemetry JOIN stg_devices USING (device_id) JOIN stg_rooms USING (room_id)
