-- uses: alert_summary
SELECT security_level, alert_count AS total_count FROM alert_summary
