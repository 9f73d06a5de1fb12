-- uses: clean_firmware
SELECT firmware_id, version_string AS firmware_version, is_critical_patch AS running_critical_patch FROM clean_firmware
