-- uses: postcode_distribution
SELECT row_number() OVER (ORDER BY device_count DESC, postal_code NULLS LAST)::INTEGER AS "position", *
FROM postcode_distribution
QUALIFY "position" <= 5
