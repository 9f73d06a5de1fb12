SELECT "timestamp" AS input, as_instant{"timestamp"} AS output, count(*) AS row_count
FROM stg_device_alert_logs
GROUP BY ALL
