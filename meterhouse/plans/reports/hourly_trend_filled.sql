-- uses: fact_telemetry_hourly
SELECT event_hour, temperature_c AS average_temp, power_kwh AS aggregate_power FROM filled_series_by{'fleet'}
