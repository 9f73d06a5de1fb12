-- Timed energy readings that have a value.
-- uses: timed_readings
SELECT * FROM timed_readings WHERE metric_type = 'Power_Usage' AND metric_value IS NOT NULL
