"""Preview the effect of individual rules on entire columns."""
