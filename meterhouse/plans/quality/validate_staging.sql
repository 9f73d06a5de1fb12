-- uses: staged_cells
SELECT
    table_name,
    column_name,
    cell AS bad_value,
    column_name NOT IN ('amount_due', 'rate_per_kwh', 'metric_value', 'is_critical_patch', 'is_peak_pricing')
        AS blocking,
    count(*) AS row_count
FROM staged_cells
WHERE is_real AND CASE
    WHEN column_name IN ('floor_number', 'square_footage') THEN as_integer{cell} IS NULL
    WHEN cell IS NULL OR column_name = 'resolved_at' AND cell IN ('', 'None') THEN false
    WHEN column_name IN ('signup_date', 'release_date', 'billing_period_start', 'billing_period_end')
        THEN as_mixed_date{cell} IS NULL
    WHEN column_name IN ('effective_from', 'timestamp', 'resolved_at') THEN as_instant{cell} IS NULL
    WHEN column_name IN ('amount_due', 'rate_per_kwh', 'metric_value') THEN as_number{cell} IS NULL
    WHEN column_name IN ('is_critical_patch', 'is_peak_pricing') THEN as_flag{cell} IS NULL
END
GROUP BY ALL
