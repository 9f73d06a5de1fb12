-- Every value of every staged table.
SELECT 'stg_customers' AS table_name, * FROM cells_of{stg_customers}
UNION ALL SELECT 'stg_properties', * FROM cells_of{stg_properties}
UNION ALL SELECT 'stg_rooms', * FROM cells_of{stg_rooms}
UNION ALL SELECT 'stg_devices', * FROM cells_of{stg_devices}
UNION ALL SELECT 'stg_firmware_releases', * FROM cells_of{stg_firmware_releases}
UNION ALL SELECT 'stg_invoices', * FROM cells_of{stg_invoices}
UNION ALL SELECT 'stg_utility_tariffs', * FROM cells_of{stg_utility_tariffs}
UNION ALL SELECT 'stg_telemetry_readings', * FROM cells_of{stg_telemetry_readings}
UNION ALL SELECT 'stg_device_alert_logs', * FROM cells_of{stg_device_alert_logs}
