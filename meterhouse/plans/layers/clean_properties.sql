-- uses: typed_properties
SELECT * EXCLUDE (is_least) FROM typed_properties
