-- Each feed message with its typed reading.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM telemetry_feed
)
SELECT
    message_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    body IS NOT NULL AS is_readable,
    body ->> 'reading_id' AS reading_id,
    body ->> 'device_id' AS device_id,
    as_instant{(body ->> 'timestamp')} AS "timestamp",
    stripped{(body ->> 'metric_type')} AS metric_type,
    as_number{(body ->> 'metric_value')} AS metric_value,
    body ->> 'unit_of_measure' AS unit_of_measure
FROM objects
