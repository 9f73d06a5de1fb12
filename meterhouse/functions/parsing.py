"""Parse typed values from staged strings, returning null for malformed input.

Spark's casts are too permissive (`10:30` is a timestamp today, `2f` a number, `yes` a boolean), so
each format is validated first. Validation costs more than the cast, so the high-volume formats
sent by devices have a fast path.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.clock import MINUTE, add_seconds, to_utc_timestamp_ntz
from meterhouse.functions.text import WHITESPACE

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ISO_DATETIME = rf"{_ISO_DATE}(?:{_ISO_TIME})?"
# A UTC offset is allowed after a time, but not after a date alone.
_ZONE = r"(?:(?<!-\d\d)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))?"
_SLASH_DATE = rf"\d\d?/\d\d?/{_YEAR}(?: \d\d?:\d\d(?::\d\d)?)?"


def _extract_matching(text: Column, pattern: str, suffix: str = "") -> Column:
    """Return the trimmed text without its suffix if it matches `pattern`, otherwise an empty string."""
    padding = f"[{WHITESPACE}]*+"
    return F.regexp_extract(text, rf"\A{padding}({pattern}){suffix}{padding}\z", 1)


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign. Fractional values return null rather than being rounded."""
    return _extract_matching(text, _INTEGER).try_cast("long")


def read_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    is_plain = (F.octet_length(text) < 300) & ~text.rlike("[^0-9.]")
    number = _extract_matching(text, _NUMBER).try_cast("double")
    return F.when(is_plain, text.try_cast("double")).when(
        F.abs(number) < math.inf, number
    )


def read_flag(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively. Surrounding whitespace is not allowed."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def _is_plain_utc(text: Column) -> Column:
    """Return whether the text has the format `2024-01-07T10:00:00[.123456]Z`; the cast validates the digits."""
    # Bytes can be indexed directly, whereas indexing characters scans from the start of the string.
    raw = text.cast("binary")
    length = F.octet_length(text)
    return (
        text.endswith("Z")
        & ~text.startswith("0000")
        & (F.instr(text, "-") == 5)
        & (F.substring(raw, 17, 1) == b":")
        & F.lit("0123456789").contains(F.substring(raw, -2, 1).cast("string"))
        & ((length == 20) | ((length <= 27) & (F.substring(raw, 20, 1) == b".")))
    )


def read_instant(text: Column) -> Column:
    """Parse an ISO date with an optional time and offset as a timestamp, defaulting to midnight and UTC."""
    local_time = F.overlay(
        F.lit("0000-00-00 00:00:00"), _extract_matching(text, _ISO_DATETIME, _ZONE), 1
    )
    as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    return F.when(_is_plain_utc(text), text.try_cast("timestamp")).otherwise(
        add_seconds(as_utc, -_offset_seconds(text))
    )


def _offset_seconds(text: Column) -> Column:
    offset = F.overlay(
        F.lit("+00:00"), F.regexp_extract(text, r"[+-]\d\d:[0-5]\d", 0), 1
    )
    return offset.cast("interval hour to minute").cast("long") * MINUTE


def read_utc_clock_time(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to a `timestamp_ntz` in UTC."""
    return to_utc_timestamp_ntz(read_instant(text))


def read_mixed_date(text: Column) -> Column:
    """Parse an ISO or slash-separated date with an optional time as a `timestamp_ntz`.

    Slash-separated dates are parsed day-first, falling back to month-first if that is invalid.
    """
    slash_date = _extract_matching(text, _SLASH_DATE)
    candidates = [
        _extract_matching(text, _ISO_DATETIME),
        *(
            F.regexp_replace(slash_date, r"^(\d+)/(\d+)/(\d+)", order)
            for order in ("$3-$2-$1", "$3-$1-$2")
        ),
    ]
    return F.coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in candidates)
    )


def parse_strict(
    parser: Callable[[Column], Column], text: Column, *, required: bool = False
) -> Column:
    """Apply `parser` to the text, failing the job if the text is unparseable, or is null and `required`."""
    failure = F.raise_error(
        F.concat(F.lit("unreadable value: "), F.coalesce(text, F.lit("null")))
    )
    return F.coalesce(parser(text), F.when(text.isNotNull() | F.lit(required), failure))
