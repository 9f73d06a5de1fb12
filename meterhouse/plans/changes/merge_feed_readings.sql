-- uses: clean_telemetry, decoded_feed
WITH winners AS (
    SELECT * EXCLUDE (message_id, received_at, is_readable)
    FROM decoded_feed
    WHERE reading_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT *, 'staged' AS origin FROM clean_telemetry ANTI JOIN winners USING (reading_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN clean_telemetry USING (reading_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN clean_telemetry USING (reading_id)
