-- uses: fact_telemetry_hourly
SELECT * RENAME (series AS device_id) FROM filled_series_by{device_id}
