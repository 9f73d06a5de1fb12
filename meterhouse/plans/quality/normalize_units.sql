-- uses: clean_telemetry
SELECT
    reading_id,
    device_id,
    "timestamp",
    metric_type,
    CASE
        WHEN kind IN ('Temperature celsius', 'Power_Usage kwh') THEN metric_value
        WHEN kind = 'Temperature fahrenheit' THEN (metric_value - 32) / 1.8
        WHEN kind = 'Power_Usage wh' THEN metric_value / 1000
    END AS standard_value,
    CASE metric_type WHEN 'Temperature' THEN 'Celsius' ELSE 'kWh' END AS standard_unit,
    CASE
        WHEN kind IN ('Temperature celsius', 'Power_Usage kwh') THEN 'standard'
        WHEN kind IN ('Temperature fahrenheit', 'Power_Usage wh') THEN 'converted'
        ELSE 'unknown'
    END AS unit_status
FROM (SELECT *, metric_type || ' ' || lower(stripped{unit_of_measure}) AS kind FROM clean_telemetry)
WHERE metric_type IN ('Temperature', 'Power_Usage')
