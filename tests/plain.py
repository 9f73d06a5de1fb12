"""Reference parsers for the warehouse's text formats, using the standard library to parse one value at a time."""

import csv
import io
import json
import math
import re
from collections.abc import Iterator
from datetime import datetime, timedelta

from meterhouse.functions.csv_text import MISSING_VALUE_TOKENS

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(Z|[+-]\d\d:\d\d)?)?",
    re.ASCII,
)
_SLASH_DATE_PATTERN = re.compile(
    r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?", re.ASCII
)
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def integer(text: str) -> int | None:
    is_int64 = (
        re.fullmatch("[+-]?[0-9]+", text.strip())
        and -(2**63) <= int(text.strip()) < 2**63
    )
    return int(text.strip()) if is_int64 else None


def number(text: str) -> float | None:
    try:
        value = float(text.strip())
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and set(text.strip()) <= set("0123456789+-.eE")
        else None
    )


def instant(text: str, *, zones: bool = True) -> datetime | None:
    match = _ISO_TIMESTAMP_PATTERN.fullmatch(text.strip())
    if not match or (match[8] and not zones):
        return None
    local_time = _datetime_or_none(*match.groups()[:6], (match[7] or "").ljust(6, "0"))
    if local_time is None or match[8] in (None, "Z"):
        return local_time
    hours = int(match[8][1:3])
    minutes = int(match[8][4:])
    offset = timedelta(hours=hours, minutes=minutes) * int(match[8][0] + "1")
    return local_time - offset if hours < 24 and minutes < 60 else None


def mixed_date(text: str) -> datetime | None:
    match = _SLASH_DATE_PATTERN.fullmatch(text.strip())
    if not match:
        return instant(text, zones=False)
    first, second, year, *time_parts = match.groups()
    return _datetime_or_none(year, second, first, *time_parts) or _datetime_or_none(
        year, first, second, *time_parts
    )


def parse_csv_file(content: str) -> tuple[list[str], list[dict]] | None:
    """Return the header and records of a CSV file, or None if it is malformed."""
    # Append a sentinel line to detect unclosed quotes: it parses as a separate record only if all quotes are closed.
    *rows, last_row = csv.reader(
        io.StringIO(content.removeprefix("\ufeff") + "\n\0", newline="")
    )
    header, *records = [row for row in rows if row] or [None]
    if last_row != ["\0"] or not header or len(set(header)) < len(header):
        return None
    if any(len(record) > len(header) for record in records):
        return None
    pairs = (zip(header, record, strict=False) for record in records)
    return header, [
        {name: field for name, field in record if field not in MISSING_VALUE_TOKENS}
        for record in pairs
    ]


def parse_json_file(content: str) -> list[dict] | None:
    """Parse a JSON array of objects, keeping values as their original text. Return None if it is malformed."""
    try:
        value = _DECODER.decode(content)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(item, dict) for item in value):
        return None
    objects = [
        [_json_value_to_text(part) for part in _split_json_elements(item)]
        for item in _split_json_elements(content.strip())
    ]
    return [dict(zip(parts[::2], parts[1::2], strict=True)) for parts in objects]


def json_object(content: str) -> dict | None:
    objects = parse_json_file(f"[{content}]") or []
    return objects[0] if len(objects) == 1 else None


def _split_json_elements(text: str) -> Iterator[str]:
    """Yield the raw JSON of each element in a valid array, or of each key and value in a valid object."""
    end = 1
    while (start := _JSON_SEPARATOR_PATTERN.match(text, end).end()) < len(text) - 1:
        end = _DECODER.raw_decode(text, start)[1]
        yield text[start:end]


def _json_value_to_text(raw_json: str) -> str | None:
    return (
        json.loads(raw_json)
        if raw_json[0] in '"n'
        else re.sub(r'("(?:[^"\\]|\\.)*")|\s+', r"\1", raw_json)
    )


def _datetime_or_none(*parts: str | None) -> datetime | None:
    try:
        return datetime(*(int(part or 0) for part in parts))
    except ValueError:
        return None
