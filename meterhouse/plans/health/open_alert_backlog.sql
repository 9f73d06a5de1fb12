-- uses: distinct_alerts
WITH alerts AS (
    SELECT
        security_level,
        date_trunc('hour', raised_at) AS raised,
        date_trunc('hour', CASE WHEN resolved_at < raised_at THEN raised_at ELSE resolved_at END) AS resolved
    FROM distinct_alerts
    WHERE raised_at IS NOT NULL
),
alert_hours AS (
    SELECT *, unnest((SELECT generate_series(min(raised), max(raised), INTERVAL 1 HOUR) FROM alerts)) AS event_hour
    FROM alerts
)
SELECT
    security_level,
    event_hour,
    count(*) FILTER (raised = event_hour) AS raised_count,
    count(*) FILTER (resolved = event_hour) AS resolved_count,
    count(*) FILTER (raised <= event_hour AND coalesce(resolved > event_hour, true)) AS open_count
FROM alert_hours
GROUP BY ALL
