-- uses: typed_invoices, energy_readings, device_homes
WITH daily AS (
    SELECT customer_id, event_day, sum(metric_value) AS kwh
    FROM energy_readings JOIN device_homes USING (device_id)
    GROUP BY ALL
)
SELECT
    invoice_id,
    i.customer_id,
    billing_period_start AS period_start,
    billing_period_end AS period_end,
    amount_due,
    count(event_day) AS metered_days,
    sum(kwh) AS metered_kwh
FROM typed_invoices i
LEFT JOIN daily d ON d.customer_id = i.customer_id AND event_day BETWEEN billing_period_start AND billing_period_end
WHERE is_least
GROUP BY ALL
