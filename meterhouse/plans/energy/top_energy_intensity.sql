-- uses: energy_readings, device_homes, typed_rooms
WITH energy AS (
    SELECT city, property_id, sum(metric_value) AS total_kwh
    FROM energy_readings JOIN device_homes USING (device_id)
    GROUP BY ALL
),
areas AS (
    SELECT property_id, sum(square_footage)::BIGINT AS floor_area
    FROM typed_rooms
    WHERE is_least AND square_footage > 0
    GROUP BY ALL
)
SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY round(total_kwh / floor_area, 9) DESC, property_id)::INTEGER
        AS "position",
    property_id,
    total_kwh,
    floor_area,
    total_kwh / floor_area AS kwh_per_sqft
FROM energy JOIN areas USING (property_id)
QUALIFY "position" <= 10
