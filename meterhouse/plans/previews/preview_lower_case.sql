SELECT email AS input, lower(stripped{email}) AS output, count(*) AS row_count FROM stg_customers GROUP BY ALL
