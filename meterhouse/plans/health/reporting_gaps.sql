-- uses: timed_readings, clean_alerts
WITH neighbours AS (
    SELECT
        device_id,
        "timestamp" AS gap_start,
        lead("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap_end
    FROM timed_readings
),
gaps AS (SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 36e8 AS gap_hours FROM neighbours WHERE gap_hours > 2)
SELECT g.*, count(DISTINCT alert_id) AS alert_count
FROM gaps g
LEFT JOIN clean_alerts a ON a.device_id = g.device_id AND a."timestamp" >= gap_start AND a."timestamp" < gap_end
GROUP BY ALL
