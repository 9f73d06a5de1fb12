-- uses: timed_readings
SELECT
    device_id,
    metric_type,
    max("timestamp") AS latest_at,
    last(metric_value ORDER BY "timestamp", metric_value) AS latest_value,
    count(*) AS reading_count,
    min(metric_value) AS min_value,
    max(metric_value) AS max_value
FROM timed_readings
WHERE metric_type IS NOT NULL AND metric_value IS NOT NULL
GROUP BY ALL
