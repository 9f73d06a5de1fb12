-- Of a device's changes at one moment, the last logged.
SELECT * REPLACE (make_timestamp(epoch_us(c.changed_at)) AS changed_at)
FROM device_changes c
QUALIFY row_number() OVER (PARTITION BY device_id, c.changed_at ORDER BY change_id DESC) = 1
