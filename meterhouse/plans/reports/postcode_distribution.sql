-- uses: property_devices
SELECT postal_code, count(DISTINCT property_id) AS property_count, count(device_id) AS device_count
FROM property_devices
GROUP BY ALL
