-- uses: clean_rooms, clean_properties
SELECT room_id, property_id, property_name, property_type, city, postal_code, room_name, floor_number, square_footage
FROM clean_rooms JOIN clean_properties USING (property_id)
