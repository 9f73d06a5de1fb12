-- uses: distinct_alerts
SELECT
    security_level,
    count(*) AS alert_count,
    count(*) - count(resolved_at) AS open_count,
    min(raised_at) FILTER (resolved_at IS NULL) AS oldest_open_at
FROM distinct_alerts
GROUP BY ALL
