SELECT * REPLACE (as_instant{s."timestamp"} AS "timestamp", as_instant{s.resolved_at} AS resolved_at)
FROM stg_device_alert_logs s
