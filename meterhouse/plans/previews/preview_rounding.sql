-- uses: clean_telemetry
SELECT metric_value AS input, round(metric_value::VARCHAR::DECIMAL(27, 9), 2)::DOUBLE AS output, count(*) AS row_count
FROM clean_telemetry
GROUP BY ALL
