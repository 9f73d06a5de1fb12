-- uses: decoded_feed
SELECT
    device_id,
    event_hour,
    count(*) AS reading_count,
    avg(metric_value) FILTER (metric_type = 'Temperature') AS mean_temperature_c,
    sum(metric_value) FILTER (metric_type = 'Power_Usage') AS total_kwh
FROM (SELECT *, date_trunc('hour', "timestamp") AS event_hour FROM decoded_feed)
WHERE device_id IS NOT NULL
    AND event_hour + INTERVAL 3 HOUR > received_at
    AND event_hour + INTERVAL 3 HOUR <= (SELECT max(received_at) FROM decoded_feed)
GROUP BY ALL
