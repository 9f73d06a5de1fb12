-- uses: clean_alerts, timed_readings
WITH points AS (
    SELECT device_id, metric_type, "timestamp" AS read_at, max(metric_value) AS amount
    FROM timed_readings
    WHERE metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, t.read_at AS temperature_at, t.amount AS temperature_value, p.read_at AS power_at, p.amount AS power_value
FROM (SELECT DISTINCT alert_id, device_id, "timestamp" AS raised_at FROM clean_alerts WHERE "timestamp" IS NOT NULL) a
ASOF LEFT JOIN (FROM points WHERE metric_type = 'Temperature') t
    ON t.device_id = a.device_id AND a.raised_at >= t.read_at
ASOF LEFT JOIN (FROM points WHERE metric_type = 'Power_Usage') p
    ON p.device_id = a.device_id AND a.raised_at >= p.read_at
