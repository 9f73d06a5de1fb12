-- Each device once, with its property.
-- uses: typed_devices, typed_rooms, typed_properties
SELECT d.device_id, p.property_id, p.customer_id, p.city, p.postal_code
FROM typed_devices d JOIN typed_rooms r USING (room_id) JOIN typed_properties p USING (property_id)
WHERE d.is_least AND r.is_least AND p.is_least
