-- uses: hourly_trend_filled, alert_distribution
SELECT 'trend' AS chart, event_hour, NULL AS security_level, average_temp, aggregate_power, NULL AS total_count
FROM hourly_trend_filled
UNION ALL SELECT 'alerts', NULL, security_level, NULL, NULL, total_count FROM alert_distribution
