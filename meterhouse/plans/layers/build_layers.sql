-- uses: import_staging, warehouse_counts
WITH staged AS (SELECT * FROM import_staging UNPIVOT (row_count FOR name IN (COLUMNS(*))))
SELECT 'staging.' || name AS table_name, row_count FROM staged
UNION ALL SELECT replace(name, 'stg_', 'core.'), row_count FROM staged
UNION ALL SELECT 'analytics.dim_locations', locations FROM warehouse_counts
UNION ALL SELECT 'analytics.dim_devices', devices FROM warehouse_counts
UNION ALL SELECT 'analytics.fact_telemetry_hourly', facts FROM warehouse_counts
