SELECT billing_period_start AS input, as_mixed_date{billing_period_start}::DATE AS output, count(*) AS row_count
FROM stg_invoices
GROUP BY ALL
