-- One row per alert, however often it was logged.
SELECT device_id, error_code, security_level, as_instant{"timestamp"} AS raised_at, resolved_at
FROM (
    SELECT * EXCLUDE (resolved_at), max(as_instant{s.resolved_at}) AS resolved_at
    FROM stg_device_alert_logs s
    GROUP BY ALL
)
