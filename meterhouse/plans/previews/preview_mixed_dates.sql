SELECT signup_date AS input, as_mixed_date{signup_date} AS output, count(*) AS row_count
FROM stg_customers
GROUP BY ALL
