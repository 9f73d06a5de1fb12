-- The type and the counts of each column of a core table.
SELECT
    column_name,
    CASE
        WHEN column_name IN ('signup_date', 'effective_from') THEN 'timestamp_ntz'
        ELSE replace(lower(facts.kind), 'varchar', 'string')
    END AS data_type,
    facts.total AS row_count,
    facts.total - facts.filled AS null_count,
    facts.different AS distinct_count
FROM (
    SELECT struct_pack(
        kind := typeof(min(COLUMNS(*))),
        total := count(*),
        filled := count(COLUMNS(*)),
        different := count(DISTINCT COLUMNS(*))
    ) AS "\0"
    FROM $arg
) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
