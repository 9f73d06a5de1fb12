-- uses: typed_customers, typed_properties, typed_invoices, device_homes, clean_telemetry
WITH readings AS (SELECT * FROM clean_telemetry JOIN device_homes USING (device_id)),
alerts AS (SELECT * FROM stg_device_alert_logs JOIN device_homes USING (device_id))
SELECT
    customer_id,
    billing_tier,
    account_status,
    (SELECT count(*) FROM typed_properties t WHERE t.customer_id = c.customer_id AND t.is_least) AS property_count,
    (SELECT count(*) FROM device_homes t WHERE t.customer_id = c.customer_id) AS device_count,
    (SELECT sum(metric_value) FROM readings t WHERE t.customer_id = c.customer_id AND metric_type = 'Power_Usage')
        AS total_kwh,
    (SELECT max("timestamp") FROM readings t WHERE t.customer_id = c.customer_id) AS last_reading_at,
    (SELECT count(DISTINCT alert_id) FROM alerts t WHERE t.customer_id = c.customer_id) AS alert_count,
    (SELECT count(*) FROM typed_invoices t WHERE t.customer_id = c.customer_id AND t.is_least) AS invoice_count,
    (SELECT sum(amount_due) FROM typed_invoices t WHERE t.customer_id = c.customer_id AND t.is_least) AS total_due
FROM typed_customers c
WHERE c.is_least
