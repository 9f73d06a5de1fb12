-- uses: decoded_feed
SELECT
    date_trunc('hour', received_at) AS received_hour,
    count(*) AS message_count,
    count(*) FILTER (NOT is_readable) AS unreadable_count,
    count(*) FILTER (is_readable AND delay IS NULL) AS untimed_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 7200) AS late_count,
    list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS median_delay_s,
    list(delay ORDER BY delay)[(count(delay) * 99 + 99) // 100] AS p99_delay_s,
    max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS delay FROM decoded_feed)
GROUP BY 1
