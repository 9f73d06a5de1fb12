-- uses: clean_telemetry
SELECT
    reading_id,
    if(metric_type = 'Temperature', metric_value, NULL) AS temperature,
    if(metric_type = 'Power_Usage', metric_value, NULL) AS power,
    if(metric_type = 'Motion_Detected', metric_value, NULL) AS motion
FROM clean_telemetry
