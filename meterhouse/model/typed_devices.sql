-- Devices cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (upper_stripped{s.mac_address} AS mac_address, upper_stripped{s.serial_number} AS serial_number),
    device_id IS NOT NULL AND row_number() OVER (PARTITION BY device_id ORDER BY s) = 1 AS is_least
FROM stg_devices s
