-- Firmware releases cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (
        as_mixed_date{s.release_date}::DATE AS release_date, as_flag{s.is_critical_patch} AS is_critical_patch
    ),
    firmware_id IS NOT NULL AND row_number() OVER (PARTITION BY firmware_id ORDER BY s) = 1 AS is_least
FROM stg_firmware_releases s
