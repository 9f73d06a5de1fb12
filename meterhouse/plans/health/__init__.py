"""Device health: alerts, firmware, reporting gaps and event bursts."""
