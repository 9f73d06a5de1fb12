-- uses: clean_properties
SELECT property_id, postal_code, room_id, room_name, device_id, device_model
FROM clean_properties LEFT JOIN stg_rooms USING (property_id) LEFT JOIN stg_devices USING (room_id)
