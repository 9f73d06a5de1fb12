SELECT last_name AS input, capitalised{last_name} AS output, count(*) AS row_count FROM stg_customers GROUP BY ALL
