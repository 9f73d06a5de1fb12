"""Standard reports on assets, alerts and hourly trends."""
