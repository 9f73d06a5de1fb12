-- uses: energy_readings, device_homes
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM energy_readings JOIN device_homes USING (device_id)
)
SELECT
    city,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS reading_count,
    sum(metric_value) AS total_kwh
FROM windowed
GROUP BY ALL
