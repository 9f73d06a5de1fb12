SELECT square_footage AS input, as_integer{square_footage} AS output, count(*) AS row_count FROM stg_rooms GROUP BY ALL
