-- uses: preview_key_texts
SELECT device_id, event_hour, md5(key_text) AS fact_key FROM preview_key_texts
