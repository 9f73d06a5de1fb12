-- A table's values by column. One row that isn't real keeps the columns of an empty table in view.
SELECT *
FROM (SELECT true AS is_real, * FROM $arg UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
