-- Readings that name a device and have a time.
-- uses: clean_telemetry
SELECT *, date_trunc('hour', "timestamp") AS event_hour, "timestamp"::DATE AS event_day
FROM clean_telemetry
WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
