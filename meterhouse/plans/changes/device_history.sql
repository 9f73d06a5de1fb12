-- uses: typed_devices, deciding_changes
WITH states AS (
    SELECT device_id, NULL::TIMESTAMP AS since, [room_id, firmware_id, hardware_status] AS state
    FROM typed_devices
    WHERE is_least
    UNION ALL
    SELECT device_id, changed_at, CASE WHEN change_type <> 'delete' THEN [room_id, firmware_id, hardware_status] END
    FROM deciding_changes
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY device_id ORDER BY since NULLS FIRST)
)
SELECT
    device_id,
    (count(state) OVER in_time)::INTEGER AS version_no,
    state[1] AS room_id,
    state[2] AS firmware_id,
    state[3] AS hardware_status,
    since AS valid_from,
    lead(since) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY device_id ORDER BY since NULLS FIRST)
QUALIFY state IS NOT NULL
