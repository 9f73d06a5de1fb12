"""Models trained on historical fleet data. Each is stored as a plain table in the `models` layer."""
