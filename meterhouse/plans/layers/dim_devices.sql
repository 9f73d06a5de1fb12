-- uses: clean_devices, preview_firmware_attributes
SELECT device_id, device_model, mac_address, serial_number, firmware_version, running_critical_patch
FROM clean_devices LEFT JOIN preview_firmware_attributes USING (firmware_id)
