-- uses: clean_alerts, energy_readings
WITH critical AS (
    SELECT DISTINCT alert_id, device_id, "timestamp" AS raised_at
    FROM clean_alerts
    WHERE lower(stripped{security_level}) = 'critical' AND "timestamp" IS NOT NULL
)
SELECT a.*, count(metric_value) AS reading_count, sum(metric_value) AS total_kwh, max(metric_value) AS max_kwh
FROM critical a
LEFT JOIN energy_readings r
    ON r.device_id = a.device_id AND r."timestamp" BETWEEN raised_at - INTERVAL 30 MINUTE AND raised_at
GROUP BY ALL
