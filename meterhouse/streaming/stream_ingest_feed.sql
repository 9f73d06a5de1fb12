-- uses: decoded_feed
SELECT
    message_id,
    received_at,
    CASE WHEN NOT is_readable THEN 'bad_payload' WHEN "timestamp" IS NULL THEN 'bad_time' ELSE 'accepted' END AS status,
    * EXCLUDE (message_id, received_at, is_readable)
FROM decoded_feed
