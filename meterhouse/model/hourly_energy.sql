-- Energy per device and hour.
-- uses: energy_readings
SELECT device_id, event_hour, sum(metric_value) AS hour_kwh FROM energy_readings GROUP BY ALL
