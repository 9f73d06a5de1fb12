-- uses: fact_telemetry_hourly
SELECT * RENAME (series AS room_id) FROM filled_series_by{room_id}
