-- uses: clean_customers, clean_properties, clean_rooms, clean_devices, clean_firmware
-- uses: clean_invoices, clean_tariffs, clean_telemetry, clean_alerts
SELECT 'customers' AS table_name, * FROM column_descriptions{clean_customers}
UNION ALL SELECT 'properties', * FROM column_descriptions{clean_properties}
UNION ALL SELECT 'rooms', * FROM column_descriptions{clean_rooms}
UNION ALL SELECT 'devices', * FROM column_descriptions{clean_devices}
UNION ALL SELECT 'firmware_releases', * FROM column_descriptions{clean_firmware}
UNION ALL SELECT 'invoices', * FROM column_descriptions{clean_invoices}
UNION ALL SELECT 'utility_tariffs', * FROM column_descriptions{clean_tariffs}
UNION ALL SELECT 'telemetry_readings', * FROM column_descriptions{clean_telemetry}
UNION ALL SELECT 'device_alert_logs', * FROM column_descriptions{clean_alerts}
