-- uses: clean_telemetry
SELECT DISTINCT * FROM clean_telemetry WHERE "timestamp" IS NOT NULL
