-- uses: distinct_alerts
WITH spans AS (
    SELECT *, CASE WHEN resolved_at >= raised_at THEN (epoch_us(resolved_at) - epoch_us(raised_at)) / 6e7 END AS span
    FROM distinct_alerts
    WHERE raised_at IS NOT NULL
)
SELECT
    error_code,
    security_level,
    count(*) AS alert_count,
    count(*) - count(resolved_at) AS open_count,
    count(resolved_at) - count(span) AS backwards_count,
    avg(span) AS mean_minutes,
    list(span ORDER BY span)[(count(span) * 50 + 99) // 100] AS median_minutes,
    list(span ORDER BY span)[(count(span) * 90 + 99) // 100] AS p90_minutes
FROM spans
GROUP BY error_code, security_level
