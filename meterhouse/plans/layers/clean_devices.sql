-- uses: typed_devices
SELECT * EXCLUDE (is_least) FROM typed_devices
