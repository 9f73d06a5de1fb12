"""Incremental table updates from late-arriving readings and device changes."""
