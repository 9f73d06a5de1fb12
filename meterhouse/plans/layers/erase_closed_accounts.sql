-- uses: dim_locations, fact_telemetry_hourly
WITH customers AS (
    SELECT customer_id FROM stg_customers GROUP BY ALL HAVING bool_and(account_status IS NOT DISTINCT FROM 'Closed')
),
properties AS (SELECT property_id FROM stg_properties SEMI JOIN customers USING (customer_id)),
rooms AS (SELECT room_id FROM stg_rooms SEMI JOIN properties USING (property_id)),
devices AS (SELECT device_id FROM stg_devices SEMI JOIN rooms USING (room_id)),
marked_devices AS (
    SELECT firmware_id, device_id IN (FROM devices) OR room_id IN (FROM rooms) AS is_erased FROM stg_devices
),
sources(name, stored, erased) AS (
    SELECT 'customers', count(*), count(*) FILTER (customer_id IN (FROM customers)) FROM stg_customers
    UNION ALL SELECT 'properties', count(*),
        count(*) FILTER (property_id IN (FROM properties) OR customer_id IN (FROM customers)) FROM stg_properties
    UNION ALL SELECT 'rooms', count(*),
        count(*) FILTER (room_id IN (FROM rooms) OR property_id IN (FROM properties)) FROM stg_rooms
    UNION ALL SELECT 'devices', count(*), count(*) FILTER (is_erased) FROM marked_devices
    UNION ALL SELECT 'firmware_releases', count(*), 0 FROM stg_firmware_releases
    UNION ALL SELECT 'invoices', count(*), count(*) FILTER (customer_id IN (FROM customers)) FROM stg_invoices
    UNION ALL SELECT 'utility_tariffs', count(*), 0 FROM stg_utility_tariffs
    UNION ALL SELECT 'telemetry_readings', count(*),
        count(*) FILTER (device_id IN (FROM devices)) FROM stg_telemetry_readings
    UNION ALL SELECT 'device_alert_logs', count(*),
        count(*) FILTER (device_id IN (FROM devices)) FROM stg_device_alert_logs
),
layers(layer, table_name, stored, erased) AS (
    SELECT 'staging', 'stg_' || name, stored, erased FROM sources
    UNION ALL SELECT 'core', name, stored, erased FROM sources
    UNION ALL SELECT 'analytics', 'dim_locations', count(*),
        count(*) FILTER (room_id IN (FROM rooms) OR property_id IN (FROM properties)) FROM dim_locations
    UNION ALL SELECT 'analytics', 'dim_devices', count(*),
        count(*) FILTER (is_erased) FROM marked_devices LEFT JOIN stg_firmware_releases USING (firmware_id)
    UNION ALL SELECT 'analytics', 'fact_telemetry_hourly', count(*),
        count(*) FILTER (device_id IN (FROM devices)) FROM fact_telemetry_hourly
)
SELECT layer, table_name, stored AS rows_before, stored - erased AS rows_after FROM layers
