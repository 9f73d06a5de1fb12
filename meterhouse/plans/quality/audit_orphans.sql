-- uses: clean_properties, clean_tariffs
WITH missing (table_name, column_name, missing_value) AS (
    SELECT 'stg_properties', 'customer_id', customer_id FROM stg_properties ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_invoices', 'customer_id', customer_id FROM stg_invoices ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_rooms', 'property_id', property_id FROM stg_rooms ANTI JOIN stg_properties USING (property_id)
    UNION ALL
    SELECT 'stg_devices', 'room_id', room_id FROM stg_devices ANTI JOIN stg_rooms USING (room_id)
    UNION ALL
    SELECT 'stg_devices', 'firmware_id', firmware_id
    FROM stg_devices ANTI JOIN stg_firmware_releases USING (firmware_id)
    UNION ALL
    SELECT 'stg_telemetry_readings', 'device_id', device_id
    FROM stg_telemetry_readings ANTI JOIN stg_devices USING (device_id)
    UNION ALL
    SELECT 'stg_device_alert_logs', 'device_id', device_id
    FROM stg_device_alert_logs ANTI JOIN stg_devices USING (device_id)
    UNION ALL
    SELECT 'stg_properties', 'postal_code', postal_code
    FROM clean_properties ANTI JOIN clean_tariffs USING (postal_code)
)
SELECT *, count(*) AS row_count FROM missing GROUP BY ALL
