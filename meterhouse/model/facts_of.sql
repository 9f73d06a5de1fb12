-- The hourly facts of a table of typed readings, rounded in whole billionths.
WITH totals AS (
    SELECT
        device_id,
        room_id,
        date_trunc('hour', "timestamp") AS event_hour,
        count(reading_id) AS total_readings_sent,
        count(billionths) FILTER (metric_type = 'Temperature') AS temperatures,
        sum(billionths) FILTER (metric_type = 'Temperature') AS degrees,
        sum(billionths) FILTER (metric_type = 'Power_Usage') AS kwh,
        max(metric_value) FILTER (metric_type = 'Motion_Detected') AS motion_triggered_count
    FROM (SELECT *, (metric_value::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS billionths FROM $arg)
    JOIN stg_devices USING (device_id)
    JOIN stg_rooms USING (room_id)
    GROUP BY ALL
)
SELECT
    md5(device_id || '_' || strftime(event_hour, '%Y-%m-%d %H:%M:%S') || '+00') AS fact_key,
    device_id,
    room_id,
    event_hour,
    hour(event_hour) AS hour_of_day,
    dayofweek(event_hour) AS day_of_week,
    total_readings_sent,
    (sign(degrees) * ((abs(degrees) + temperatures * 5000000) // (temperatures * 10000000)))::DOUBLE / 100
        AS avg_temperature_c,
    (sign(kwh) * ((abs(kwh) + 50000) // 100000))::DOUBLE / 10000 AS total_power_kwh,
    motion_triggered_count
FROM totals
