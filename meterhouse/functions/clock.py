"""UTC timestamp and time-bucketing helpers.

Spark's `date_trunc`, `hour` and `to_date` depend on the session time zone. These functions use
epoch arithmetic instead, so keys and buckets are the same on every cluster.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH_WEEKDAY = 4


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO string, assuming UTC if it has no time zone."""
    instant = datetime.fromisoformat(text)
    return F.lit(instant if instant.tzinfo else instant.replace(tzinfo=UTC))


def period_number(instant: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def period_start(instant: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period of length `seconds`."""
    return F.timestamp_seconds(period_number(instant, seconds) * seconds)


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return period_start(instant, HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_number(instant, HOUR), F.lit(24))


def day_of_week(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.pmod(period_number(instant, DAY) + _EPOCH_WEEKDAY, F.lit(7))


def format_utc_hour(instant: Column | str) -> Column:
    """The instant's UTC hour, written like `2024-01-07 10:00:00+00`."""
    hour = F.lpad(hour_of_day(instant).cast("string"), 2, "0")
    return F.concat(
        utc_day(instant).cast("string"), F.lit(" "), hour, F.lit(":00:00+00")
    )


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)


def from_utc_timestamp_ntz(column_name: str) -> Column:
    """Convert a `timestamp_ntz` column to a timestamp, interpreting it as UTC."""
    return F.concat(F.col(column_name).cast("string"), F.lit("Z")).cast("timestamp")


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add the given number of seconds to the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def elapsed_time(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the fractional duration from `start` to `end`, in units of `unit` seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit * MICROS_PER_SECOND)
