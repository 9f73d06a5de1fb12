-- uses: asset_inventory, top_postcodes, alerts_by_volume
SELECT
    'inventory' AS section,
    unnest([1, 2, 3, 4]) AS "position",
    unnest(['total_customers', 'total_properties', 'total_devices', 'total_logs']) AS label,
    unnest([total_customers, total_properties, total_devices, total_logs]) AS total,
    NULL::BIGINT AS detail
FROM asset_inventory
UNION ALL SELECT 'postcodes', "position", postal_code, device_count, property_count FROM top_postcodes
UNION ALL SELECT 'alerts', * FROM alerts_by_volume
