-- Rooms cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (as_integer{s.floor_number} AS floor_number, as_integer{s.square_footage} AS square_footage),
    room_id IS NOT NULL AND row_number() OVER (PARTITION BY room_id ORDER BY s) = 1 AS is_least
FROM stg_rooms s
