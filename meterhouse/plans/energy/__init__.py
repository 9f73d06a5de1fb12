"""Energy use and indoor climate of devices, rooms and properties."""
