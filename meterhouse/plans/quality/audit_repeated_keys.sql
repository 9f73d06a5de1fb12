WITH keyed (table_name, key_value, record) AS (
    SELECT 'stg_customers', customer_id, to_json(t) FROM stg_customers t
    UNION ALL SELECT 'stg_properties', property_id, to_json(t) FROM stg_properties t
    UNION ALL SELECT 'stg_rooms', room_id, to_json(t) FROM stg_rooms t
    UNION ALL SELECT 'stg_devices', device_id, to_json(t) FROM stg_devices t
    UNION ALL SELECT 'stg_firmware_releases', firmware_id, to_json(t) FROM stg_firmware_releases t
    UNION ALL SELECT 'stg_invoices', invoice_id, to_json(t) FROM stg_invoices t
    UNION ALL SELECT 'stg_utility_tariffs', tariff_id, to_json(t) FROM stg_utility_tariffs t
    UNION ALL SELECT 'stg_telemetry_readings', reading_id, to_json(t) FROM stg_telemetry_readings t
    UNION ALL SELECT 'stg_device_alert_logs', alert_id, to_json(t) FROM stg_device_alert_logs t
)
SELECT
    table_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT record) AS version_count,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN version_count = 1 THEN 'copies' ELSE 'conflict' END AS problem
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
