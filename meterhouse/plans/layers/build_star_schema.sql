-- uses: warehouse_counts
SELECT * FROM warehouse_counts
