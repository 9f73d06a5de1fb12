SELECT
    * REPLACE (
        as_instant{s."timestamp"} AS "timestamp",
        stripped{s.metric_type} AS metric_type,
        as_number{s.metric_value} AS metric_value
    )
FROM stg_telemetry_readings s
