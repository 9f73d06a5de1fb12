-- uses: clean_properties
WITH split AS (
    SELECT *, regexp_extract(
        compact_postcode{postal_code},
        '^([A-Z][A-Z]?)([0-9][A-Z0-9]?)([0-9])([A-Z][A-Z])$',
        ['letters', 'number', 'digit', 'unit']
    ) AS part
    FROM clean_properties
),
areas AS (SELECT *, nullif(part.letters, '') AS area FROM split)
SELECT
    property_id,
    postal_code,
    area IS NOT NULL AS is_valid,
    area || part.number || ' ' || part.digit || part.unit AS canonical_code,
    area,
    area || part.number AS district,
    area || part.number || ' ' || part.digit AS sector
FROM areas
