SELECT postal_code AS input, upper_stripped{postal_code} AS output, count(*) AS row_count
FROM stg_properties
GROUP BY ALL
