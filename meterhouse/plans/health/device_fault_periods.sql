-- uses: distinct_alerts
WITH starts AS (
    SELECT device_id, raised_at, max(coalesce(resolved_at, 'infinity')) AS ends_at, count(*) AS alerts
    FROM distinct_alerts
    WHERE device_id IS NOT NULL AND raised_at <= coalesce(resolved_at, 'infinity')
    GROUP BY ALL
),
reached AS (
    SELECT *, max(ends_at) OVER (
        PARTITION BY device_id ORDER BY raised_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM starts
),
numbered AS (
    SELECT *, count(*) FILTER (raised_at > reach) OVER (PARTITION BY device_id ORDER BY raised_at) AS period
    FROM reached
)
SELECT
    device_id,
    min(raised_at) AS period_start,
    nullif(max(ends_at), 'infinity') AS period_end,
    sum(alerts)::BIGINT AS alert_count,
    (epoch_us(period_end) - epoch_us(period_start)) / 6e7 AS fault_minutes
FROM numbered
GROUP BY device_id, period
