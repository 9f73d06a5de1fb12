-- uses: fact_telemetry_hourly
SELECT
    row_number() OVER (ORDER BY event_hour NULLS LAST) AS "position",
    event_hour,
    avg(avg_temperature_c) AS average_temp,
    sum(total_power_kwh) AS aggregate_power
FROM fact_telemetry_hourly
GROUP BY event_hour
