-- uses: merge_feed_readings
SELECT * FROM facts_of{merge_feed_readings}
