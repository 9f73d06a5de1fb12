-- uses: typed_invoices
WITH dated AS (
    SELECT invoice_id, customer_id, billing_period_start AS period_start, billing_period_end AS period_end
    FROM typed_invoices
    WHERE is_least AND customer_id IS NOT NULL
),
ordered AS (
    SELECT *, max(period_end) OVER (
        PARTITION BY customer_id ORDER BY period_start, period_end, invoice_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM dated
    WHERE period_start <= period_end
)
SELECT *, 'reversed' AS problem, period_start - period_end AS day_count FROM dated WHERE period_end < period_start
UNION ALL
SELECT * EXCLUDE (reach), 'overlap', least(period_end, reach) - period_start + 1
FROM ordered
WHERE period_start <= reach
UNION ALL
SELECT * EXCLUDE (reach), 'gap', period_start - reach - 1 FROM ordered WHERE period_start > reach + 1
