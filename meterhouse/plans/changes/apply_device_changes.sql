-- uses: deciding_changes
WITH latest AS (
    SELECT * FROM deciding_changes QUALIFY changed_at = max(changed_at) OVER (PARTITION BY device_id)
),
merged AS (
    SELECT * FROM stg_devices ANTI JOIN latest USING (device_id)
    UNION ALL BY NAME SELECT * EXCLUDE (change_id, change_type) FROM latest WHERE change_type <> 'delete'
)
SELECT * REPLACE (upper_stripped{m.mac_address} AS mac_address, upper_stripped{m.serial_number} AS serial_number)
FROM merged m
