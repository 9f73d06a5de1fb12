-- uses: fact_telemetry_hourly
SELECT
    room_id,
    event_hour::DATE AS event_day,
    count(DISTINCT event_hour) FILTER (motion > 0) AS occupied_hours,
    count(DISTINCT event_hour) FILTER (motion <= 0) AS vacant_hours,
    coalesce(sum(total_power_kwh) FILTER (motion > 0), 0) AS occupied_kwh,
    coalesce(sum(total_power_kwh) FILTER (motion <= 0), 0) AS vacant_kwh,
    coalesce(sum(total_power_kwh) FILTER (motion IS NULL), 0) AS unknown_kwh
FROM (
    SELECT *, max(motion_triggered_count) OVER (PARTITION BY room_id, event_hour) AS motion FROM fact_telemetry_hourly
)
WHERE event_hour IS NOT NULL
GROUP BY ALL
HAVING count(motion) > 0
