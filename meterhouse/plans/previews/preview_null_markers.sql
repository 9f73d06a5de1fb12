SELECT resolved_at AS input, nullif(nullif(resolved_at, 'None'), '') AS output, count(*) AS row_count
FROM stg_device_alert_logs
GROUP BY ALL
