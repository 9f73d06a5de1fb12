-- uses: typed_devices, typed_firmware
SELECT
    device_id,
    d.firmware_id,
    own.release_date,
    CASE WHEN own.release_date IS NOT NULL THEN count(patch.firmware_id) END AS missed_patches,
    min(patch.release_date) AS exposed_since,
    CASE WHEN missed_patches > 0 THEN 'exposed' WHEN missed_patches = 0 THEN 'current' ELSE 'unknown' END AS status
FROM typed_devices d
LEFT JOIN (FROM typed_firmware WHERE is_least) own ON own.firmware_id = d.firmware_id
LEFT JOIN (FROM typed_firmware WHERE is_least AND is_critical_patch) patch ON patch.release_date > own.release_date
WHERE d.is_least
GROUP BY device_id, d.firmware_id, own.release_date
