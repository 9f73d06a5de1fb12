-- uses: clean_alerts
SELECT alert_id, security_level, resolved_at, resolved_at IS NULL AS is_unresolved FROM clean_alerts
