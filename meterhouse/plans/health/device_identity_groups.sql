-- uses: clean_devices
WITH RECURSIVE marks AS (
    SELECT DISTINCT device_id, unnest([
        'address ' || nullif(nullif(replace(mac_address, '-', ':'), '02:00:00:00:00:00'), ''),
        'serial ' || nullif(serial_number, '')
    ]) AS mark
    FROM clean_devices
    WHERE device_id IS NOT NULL
),
hubs AS (SELECT device_id, min(device_id) OVER (PARTITION BY mark) AS hub FROM marks WHERE mark IS NOT NULL),
links (one, other) AS MATERIALIZED (SELECT device_id, hub FROM hubs UNION SELECT hub, device_id FROM hubs),
reached (device_id, origin) AS (
    SELECT device_id, device_id FROM marks
    UNION
    SELECT other, origin FROM reached JOIN links ON one = device_id AND other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT device_id, min(origin) AS group_id FROM reached GROUP BY ALL)
