SELECT metric_type AS input, stripped{metric_type} AS output, count(*) AS row_count
FROM stg_telemetry_readings
GROUP BY ALL
