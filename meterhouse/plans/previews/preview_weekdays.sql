-- uses: clean_alerts
SELECT "timestamp" AS input, dayofweek("timestamp") AS output, count(*) AS row_count FROM clean_alerts GROUP BY ALL
