-- uses: typed_customers
SELECT * EXCLUDE (is_least) FROM typed_customers
