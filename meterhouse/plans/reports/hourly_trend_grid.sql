-- uses: hourly_trend
SELECT event_hour, average_temp, aggregate_power
FROM (SELECT unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR)) AS event_hour FROM hourly_trend)
LEFT JOIN hourly_trend USING (event_hour)
