-- Customers cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (
        capitalised{s.first_name} AS first_name,
        capitalised{s.last_name} AS last_name,
        lower(stripped{s.email}) AS email,
        as_mixed_date{s.signup_date} AS signup_date
    ),
    customer_id IS NOT NULL AND row_number() OVER (PARTITION BY customer_id ORDER BY s) = 1 AS is_least
FROM stg_customers s
