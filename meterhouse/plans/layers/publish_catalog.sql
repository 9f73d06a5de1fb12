-- uses: build_layers, merge_feed_readings, apply_device_changes
WITH refreshed AS (
    SELECT 'core.telemetry_readings' AS table_name, count(*) AS rows_after FROM merge_feed_readings
    UNION ALL SELECT 'core.devices', count(*) FROM apply_device_changes
    UNION ALL SELECT 'analytics.dim_devices', count(*)
    FROM apply_device_changes LEFT JOIN stg_firmware_releases USING (firmware_id)
    UNION ALL SELECT 'analytics.fact_telemetry_hourly', count(*) FROM (
        SELECT DISTINCT device_id, room_id, date_trunc('hour', "timestamp")
        FROM merge_feed_readings JOIN apply_device_changes USING (device_id) JOIN stg_rooms USING (room_id)
    )
),
staged AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns WHERE starts_with(table_name, 'stg_') GROUP BY ALL
),
shown AS (
    SELECT unnest(['staging.' || table_name, 'core.' || table_name[5:]]) AS table_name, column_names FROM staged
    UNION ALL SELECT 'analytics.dim_locations', ['room_id', 'property_id', 'property_name', 'property_type', 'city',
        'postal_code', 'room_name', 'floor_number', 'square_footage']
    UNION ALL SELECT 'analytics.dim_devices', ['device_id', 'device_model', 'mac_address', 'serial_number',
        'firmware_version', 'running_critical_patch']
    UNION ALL SELECT 'analytics.fact_telemetry_hourly', ['fact_key', 'device_id', 'room_id', 'event_hour',
        'hour_of_day', 'day_of_week', 'total_readings_sent', 'avg_temperature_c', 'total_power_kwh',
        'motion_triggered_count']
)
SELECT
    split_part(b.table_name, '.', 1) AS layer,
    split_part(b.table_name, '.', 2) AS table_name,
    column_names,
    row_count AS rows_before,
    coalesce(rows_after, row_count) AS rows_after
FROM build_layers b JOIN shown USING (table_name) LEFT JOIN refreshed USING (table_name)
