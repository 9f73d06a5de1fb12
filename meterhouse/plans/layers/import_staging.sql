SELECT
    (SELECT count(*) FROM stg_customers) AS stg_customers,
    (SELECT count(*) FROM stg_properties) AS stg_properties,
    (SELECT count(*) FROM stg_rooms) AS stg_rooms,
    (SELECT count(*) FROM stg_devices) AS stg_devices,
    (SELECT count(*) FROM stg_firmware_releases) AS stg_firmware_releases,
    (SELECT count(*) FROM stg_invoices) AS stg_invoices,
    (SELECT count(*) FROM stg_utility_tariffs) AS stg_utility_tariffs,
    (SELECT count(*) FROM stg_telemetry_readings) AS stg_telemetry_readings,
    (SELECT count(*) FROM stg_device_alert_logs) AS stg_device_alert_logs
