-- uses: clean_telemetry
SELECT * FROM facts_of{clean_telemetry}
