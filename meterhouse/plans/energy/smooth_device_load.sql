-- uses: hourly_energy
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_hour) AS step FROM hourly_energy
),
levels AS (
    SELECT *, hour_kwh AS smoothed_kwh FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, n.hour_kwh + pow(0.8, date_diff('hour', l.event_hour, n.event_hour)) * (l.smoothed_kwh - n.hour_kwh)
    FROM levels l JOIN numbered n ON n.device_id = l.device_id AND n.step = l.step + 1
)
SELECT * EXCLUDE (step) FROM levels
