-- uses: typed_invoices, typed_customers
WITH monthly AS (
    SELECT
        date_trunc('month', billing_period_start)::DATE AS billing_month,
        billing_tier,
        count(*) AS invoice_count,
        count(*) - count(amount_due) AS unpriced_count,
        coalesce(sum(amount_due), 0) AS total_due,
        coalesce(sum(amount_due) FILTER (lower(stripped{payment_status}) <> 'settled'), 0) AS unpaid_due
    FROM typed_invoices i LEFT JOIN typed_customers c ON c.customer_id = i.customer_id AND c.is_least
    WHERE i.is_least AND billing_period_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(unpaid_due) OVER (PARTITION BY billing_tier ORDER BY billing_month) AS running_unpaid FROM monthly
