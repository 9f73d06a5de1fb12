-- uses: typed_firmware
SELECT * EXCLUDE (is_least) FROM typed_firmware
