"""Deduplication and predicates for the alert log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import equals_normalized
from meterhouse.model.cleaning import cleaned
from meterhouse.schemas import ALERTS

# Deduplication key, compared on the raw staged values. An alert is logged when it is raised
# and may be logged again when it is resolved.
ALERT_IDENTITY = ("alert_id", "device_id", "timestamp", "error_code", "security_level")


def deduplicate_alerts(staged_alerts: DataFrame) -> DataFrame:
    """Return one row per alert with its raw key columns, latest parseable `resolved_at`, and `raised_at`."""
    alerts = staged_alerts.groupBy(*ALERT_IDENTITY).agg(
        F.max(cleaned(ALERTS, "resolved_at")).alias("resolved_at")
    )
    return alerts.withColumn("raised_at", cleaned(ALERTS, "timestamp"))


def is_unresolved() -> Column:
    """Return whether a typed alert is still open."""
    return F.col("resolved_at").isNull()


def is_critical() -> Column:
    """Return whether an alert's level is Critical, ignoring case and surrounding whitespace; false if null."""
    return F.coalesce(
        equals_normalized(F.col("security_level"), "Critical"), F.lit(False)
    )
