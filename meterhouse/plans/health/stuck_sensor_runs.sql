-- uses: timed_readings
WITH points AS (
    SELECT device_id, "timestamp" AS read_at, max(metric_value) AS stuck_value
    FROM timed_readings
    WHERE metric_type = 'Temperature' AND metric_value IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY read_at)
            - row_number() OVER (PARTITION BY device_id, stuck_value ORDER BY read_at) AS run
    FROM points
)
SELECT device_id, min(read_at) AS run_start, max(read_at) AS run_end, count(*) AS point_count, stuck_value
FROM runs
GROUP BY device_id, stuck_value, run
HAVING count(*) >= 10
