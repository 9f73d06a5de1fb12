"""Cleaning rules that convert staged strings to the typed columns of the core layer.

Cleaning keeps every row and needs no shuffle. Columns without a rule pass through unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import parsing, text
from meterhouse.functions.dates import DateFormat, read_date, read_day
from meterhouse.functions.reuse import built_once
from meterhouse.schemas import ALERTS, READINGS

# Placeholder values of resolved_at for alerts that are still open.
UNRESOLVED_MARKERS = ("None", "")


@dataclass(frozen=True)
class CleaningRule:
    """Conversion and validation settings for a column."""

    convert: Callable[[Column], Column]
    # Expected input format. If None, the rule only normalizes and does not validate.
    form: str | None = None
    # Whether a violation fails a strict load.
    blocking: bool = False
    # Whether null is a violation.
    required: bool = False
    # Strings that represent null and are not violations.
    null_markers: tuple[str, ...] = ()

    def is_fault(self, staged: Column, converted: Column) -> Column:
        """Return whether a staged value violates the rule, given the result of converting it."""
        is_unparseable = converted.isNull() & ~staged.isin(*self.null_markers)
        return F.when(staged.isNull(), self.required).otherwise(is_unparseable)


_NAME = CleaningRule(text.strip_capitalize)
_CODE = CleaningRule(text.strip_upper)
_NUMBER = CleaningRule(parsing.read_number, "number")
_FLAG = CleaningRule(parsing.read_flag, "flag")
_INTEGER = CleaningRule(parsing.read_integer, "integer", blocking=True, required=True)
_DATE = CleaningRule(read_day, "date", blocking=True)
_TIMESTAMP = CleaningRule(parsing.read_instant, "instant", blocking=True)

RULES = {
    "customers": {
        "first_name": _NAME,
        "last_name": _NAME,
        "email": CleaningRule(text.strip_lower),
        "signup_date": replace(_DATE, convert=read_date),
    },
    "properties": {"property_name": CleaningRule(text.strip), "postal_code": _CODE},
    "rooms": {"floor_number": _INTEGER, "square_footage": _INTEGER},
    "devices": {"mac_address": _CODE, "serial_number": _CODE},
    "firmware_releases": {"release_date": _DATE, "is_critical_patch": _FLAG},
    "invoices": {
        "billing_period_start": _DATE,
        "billing_period_end": _DATE,
        "amount_due": _NUMBER,
    },
    "utility_tariffs": {
        "postal_code": _CODE,
        "rate_per_kwh": _NUMBER,
        "is_peak_pricing": _FLAG,
        "effective_from": replace(_TIMESTAMP, convert=parsing.read_utc_clock_time),
    },
    READINGS: {
        "timestamp": _TIMESTAMP,
        "metric_type": CleaningRule(text.strip),
        "metric_value": _NUMBER,
    },
    ALERTS: {
        "timestamp": _TIMESTAMP,
        "resolved_at": replace(_TIMESTAMP, null_markers=UNRESOLVED_MARKERS),
    },
}


@built_once
def cleaned(
    table: str,
    column: str,
    strict: bool = False,
    spellings: tuple[DateFormat, ...] = (),
) -> Column:
    """Build the expression that applies a staged column's cleaning rule."""
    rule, staged = RULES[table][column], F.col(column)
    convert = (
        partial(rule.convert, spellings=spellings)
        if rule.form == "date"
        else rule.convert
    )
    if strict and rule.blocking:
        return parsing.parse_strict(
            convert, text.null_if_in(staged, rule.null_markers), required=rule.required
        )
    return convert(staged)


def clean(
    staged: DataFrame,
    table: str,
    *,
    strict: bool = False,
    spellings: Sequence[DateFormat] = ()
) -> DataFrame:
    """Apply a table's cleaning rules to the columns present in a batch or streaming DataFrame.

    Unparseable values become null. With `strict`, violating a blocking rule fails the job that evaluates it.
    Dates that the default mixed-format parser rejects are tried against the formats in `spellings`, in order.
    """
    columns_to_clean = [column for column in RULES[table] if column in staged.columns]
    return staged.withColumns(
        {
            column: cleaned(table, column, strict, tuple(spellings))
            for column in columns_to_clean
        }
    )


def typed_columns(table: str) -> dict[str, CleaningRule]:
    """Return the table's rules that validate a format, keyed by column."""
    return {column: rule for column, rule in RULES[table].items() if rule.form}
