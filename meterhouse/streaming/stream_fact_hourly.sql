-- uses: fact_telemetry_hourly
SELECT * FROM fact_telemetry_hourly WHERE event_hour IS NOT NULL
