-- uses: hourly_energy
WITH baselines AS (
    SELECT
        h.*,
        count(*) AS baseline_hours,
        avg(b.hour_kwh) AS baseline_mean,
        stddev_samp(b.hour_kwh) AS baseline_stddev
    FROM hourly_energy h
    JOIN hourly_energy b
        ON b.device_id = h.device_id AND b.event_hour < h.event_hour AND b.event_hour >= h.event_hour - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, (hour_kwh - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
WHERE baseline_hours >= 12 AND baseline_stddev > 1e-6 AND abs(z_score) > 3
