-- uses: clean_telemetry
WITH listed AS (
    SELECT device_id, count(r.room_id) AS matches FROM stg_devices LEFT JOIN stg_rooms r USING (room_id) GROUP BY ALL
)
SELECT
    "timestamp"::DATE AS event_day,
    CASE
        WHEN matches IS NULL THEN 'unknown_device'
        WHEN matches = 0 THEN 'unknown_room'
        WHEN matches = 1 THEN 'loaded'
        ELSE 'multiplied'
    END AS outcome,
    count(*) AS reading_rows,
    coalesce(sum(matches) FILTER (reading_id IS NOT NULL), 0)::BIGINT AS counted_in_fact
FROM clean_telemetry LEFT JOIN listed USING (device_id)
GROUP BY ALL
