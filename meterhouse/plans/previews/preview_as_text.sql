-- uses: clean_rooms
SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') AS "\0" FROM clean_rooms
