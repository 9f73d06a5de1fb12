SELECT metric_value AS input, as_number{metric_value} AS output, count(*) AS row_count
FROM stg_telemetry_readings
GROUP BY ALL
