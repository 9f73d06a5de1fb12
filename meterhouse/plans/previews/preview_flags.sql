SELECT is_peak_pricing AS input, as_flag{is_peak_pricing} AS output, count(*) AS row_count
FROM stg_utility_tariffs
GROUP BY ALL
