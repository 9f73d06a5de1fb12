-- uses: clean_telemetry
SELECT *, device_id || '_' || strftime(event_hour, '%Y-%m-%d %H:%M:%S') || '+00' AS key_text
FROM (SELECT DISTINCT device_id, date_trunc('hour', "timestamp") AS event_hour FROM clean_telemetry)
