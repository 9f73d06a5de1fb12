-- uses: typed_invoices
SELECT * EXCLUDE (is_least) FROM typed_invoices
