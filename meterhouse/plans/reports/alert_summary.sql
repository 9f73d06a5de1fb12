-- uses: clean_alerts
SELECT security_level, count(*) AS alert_count, count(*) - count(resolved_at) AS active_unresolved
FROM clean_alerts
GROUP BY ALL
