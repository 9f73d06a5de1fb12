-- uses: typed_rooms
SELECT * EXCLUDE (is_least) FROM typed_rooms
