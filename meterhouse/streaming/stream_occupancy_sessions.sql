-- uses: timed_readings, typed_devices
WITH motion AS (
    SELECT
        room_id,
        device_id,
        "timestamp" AS seen_at,
        lag("timestamp") OVER (PARTITION BY room_id ORDER BY "timestamp") + INTERVAL 15 MINUTE < "timestamp" AS opens
    FROM timed_readings JOIN typed_devices USING (device_id)
    WHERE is_least AND room_id IS NOT NULL AND metric_type = 'Motion_Detected' AND metric_value > 0
)
SELECT
    room_id,
    min(seen_at) AS session_start,
    max(seen_at) AS session_end,
    count(*) AS trigger_count,
    count(DISTINCT device_id) AS device_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY room_id ORDER BY seen_at) AS session_no FROM motion)
GROUP BY room_id, session_no
