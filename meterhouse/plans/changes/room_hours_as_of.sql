-- uses: timed_readings, device_history
SELECT
    room_id,
    event_hour,
    count(*) AS reading_count,
    avg(metric_value) FILTER (metric_type = 'Temperature') AS mean_temperature_c,
    sum(metric_value) FILTER (metric_type = 'Power_Usage') AS total_kwh
FROM timed_readings JOIN device_history USING (device_id)
WHERE room_id IS NOT NULL AND coalesce("timestamp" >= valid_from, true) AND coalesce("timestamp" < valid_to, true)
GROUP BY ALL
