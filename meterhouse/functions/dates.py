"""Custom date formats that extend the default ISO and slash-separated date parsing."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.parsing import read_mixed_date
from meterhouse.functions.text import WHITESPACE

# English month names.
_MONTHS = "january february march april may june july august september october november december".split()
_FIELDS = {"yyyy": r"(?!0000)\d{4}", "MMM": "[A-Za-z]++", "M": r"\d\d?", "d": r"\d\d?"}
_FIELD = re.compile(f"({'|'.join(_FIELDS)})")


@dataclass(frozen=True)
class DateFormat:
    """A named date format such as `d MMM yyyy`. Values may end with a space and a time (`H:mm` or `H:mm:ss`).

    `yyyy` is a four-digit year, `M` and `d` are a one- or two-digit month and day, and `MMM` is a
    case-insensitive English month name or three-letter abbreviation. Other characters match literally.
    """

    name: str
    layout: str

    def __post_init__(self):
        if sorted(field[0] for field in _FIELD.findall(self.layout)) != ["M", "d", "y"]:
            raise ValueError(
                f"the date layout {self.layout!r} needs one each of yyyy, M or MMM, and d"
            )

    def read(self, text: Column) -> Column:
        """Parse the trimmed text as a `timestamp_ntz`, returning null for a format mismatch or an invalid date."""
        fields = _FIELD.findall(self.layout)
        parts = _FIELD.split(self.layout)
        date_pattern = "".join(
            f"({_FIELDS[part]})" if part in _FIELDS else re.escape(part)
            for part in parts
        )
        pattern = rf"\A[{WHITESPACE}]*+{date_pattern}((?: \d\d?:\d\d(?::\d\d)?)?)[{WHITESPACE}]*+\z"
        captures = {
            field: F.regexp_extract(text, pattern, group)
            for group, field in enumerate([*fields, "time"], 1)
        }
        if "MMM" in captures:
            month_names = F.lit(
                [name for month in _MONTHS for name in (month, month[:3])]
            )
            captures["M"] = F.ceil(
                F.array_position(month_names, F.lower(captures["MMM"])) / 2
            ).cast("string")
        iso = F.concat(
            F.concat_ws("-", captures["yyyy"], captures["M"], captures["d"]),
            captures["time"],
        )
        return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def read_date(text: Column, spellings: Sequence[DateFormat] = ()) -> Column:
    """Parse the text with `read_mixed_date`, falling back to the first matching format in `spellings`."""
    return F.coalesce(
        read_mixed_date(text), *(date_format.read(text) for date_format in spellings)
    )


def read_day(text: Column, spellings: Sequence[DateFormat] = ()) -> Column:
    """Parse the text with `read_date` and drop the time component."""
    return read_date(text, spellings).cast("date")


def detect_date_format(text: Column, spellings: Sequence[DateFormat]) -> Column:
    """Return the name of the format that `read_date` uses for the text, or `mixed` for a default format."""
    parsers = [
        ("mixed", read_mixed_date),
        *((date_format.name, date_format.read) for date_format in spellings),
    ]
    return F.coalesce(
        *(F.when(parse(text).isNotNull(), name) for name, parse in parsers)
    )
