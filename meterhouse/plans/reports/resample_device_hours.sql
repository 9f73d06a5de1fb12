-- uses: timed_readings
WITH grid AS (
    SELECT
        device_id,
        metric_type,
        unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour
    FROM timed_readings
    WHERE metric_type IS NOT NULL
    GROUP BY device_id, metric_type
)
SELECT device_id, metric_type, event_hour, count(metric_value) AS value_count, avg(metric_value) AS mean_value
FROM grid LEFT JOIN timed_readings USING (device_id, metric_type, event_hour)
GROUP BY ALL
