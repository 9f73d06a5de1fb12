-- uses: typed_devices, typed_firmware
WITH per_device AS (
    SELECT
        device_id,
        device_model,
        firmware_id,
        count(DISTINCT alert_id) AS alerts,
        count(DISTINCT alert_id) FILTER (lower(stripped{security_level}) = 'critical') AS critical
    FROM typed_devices LEFT JOIN stg_device_alert_logs USING (device_id)
    WHERE is_least
    GROUP BY ALL
)
SELECT
    device_model,
    firmware_id,
    version_string AS firmware_version,
    count(*) AS device_count,
    count(*) FILTER (alerts > 0) AS alerting_devices,
    sum(alerts)::BIGINT AS alert_count,
    sum(critical)::BIGINT AS critical_count,
    avg(alerts) AS alerts_per_device
FROM per_device LEFT JOIN (FROM typed_firmware WHERE is_least) USING (firmware_id)
GROUP BY ALL
