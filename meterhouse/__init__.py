"""A Spark warehouse for the readings, alerts and bills of a fleet of connected home devices."""
