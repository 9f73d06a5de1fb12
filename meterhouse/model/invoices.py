"""Payment status logic for the invoice table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import equals_normalized

PAID_STATUS = "Settled"


def is_unpaid(paid_status: str = PAID_STATUS) -> Column:
    """Return whether an invoice's status differs from `paid_status`; null if the status is null."""
    return ~equals_normalized(F.col("payment_status"), paid_status)
