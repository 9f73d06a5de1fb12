-- uses: typed_devices, timed_readings, clean_telemetry
WITH seen AS (
    SELECT
        device_id,
        hardware_status,
        min("timestamp") AS first_seen,
        max("timestamp") AS last_seen,
        count(DISTINCT event_hour) AS active_hours,
        active_hours / (date_diff('hour', min(event_hour), max(event_hour)) + 1) AS coverage
    FROM typed_devices LEFT JOIN timed_readings USING (device_id)
    WHERE is_least
    GROUP BY device_id, hardware_status
)
SELECT
    *,
    CASE
        WHEN last_seen IS NULL THEN 'never'
        WHEN last_seen + INTERVAL 24 HOUR < (SELECT max("timestamp") FROM clean_telemetry) THEN 'silent'
        ELSE 'live'
    END AS reporting
FROM seen
