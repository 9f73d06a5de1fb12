-- Properties cleaned, with whether each row is the least of its id.
SELECT
    s.* REPLACE (stripped{s.property_name} AS property_name, upper_stripped{s.postal_code} AS postal_code),
    property_id IS NOT NULL AND row_number() OVER (PARTITION BY property_id ORDER BY s) = 1 AS is_least
FROM stg_properties s
