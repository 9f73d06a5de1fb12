-- uses: staged_cells
WITH cells AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM staged_cells)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_real) AS row_count,
    count(*) FILTER (is_real AND cell IS NULL) AS null_count,
    count(*) FILTER (cell = 'None') AS none_count,
    count(*) FILTER (stripped{cell} = '') AS blank_count,
    count(*) FILTER (stripped{cell} NOT IN ('', cell)) AS padded_count,
    max(length(cell)) AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    max(frequency) AS top_count
FROM cells
GROUP BY ALL
