-- Invoices cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (
        as_mixed_date{s.billing_period_start}::DATE AS billing_period_start,
        as_mixed_date{s.billing_period_end}::DATE AS billing_period_end,
        as_number{s.amount_due} AS amount_due
    ),
    invoice_id IS NOT NULL AND row_number() OVER (PARTITION BY invoice_id ORDER BY s) = 1 AS is_least
FROM stg_invoices s
