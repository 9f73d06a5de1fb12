-- uses: import_staging
SELECT
    stg_customers AS total_customers,
    stg_properties AS total_properties,
    stg_devices AS total_devices,
    stg_telemetry_readings AS total_logs
FROM import_staging
