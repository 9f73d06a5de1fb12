"""Split CSV text in a string column into records and fields.

`from_csv` parses a single record with a known schema and tolerates malformed quoting. Source files
have their own headers and must be rejected when truncated, so they are split with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,]*+'
_FIELD_OF_LINE = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?![ \t]*+(?:[\r\n]|\z)){_FIELD_OF_LINE}(?:,{_FIELD_OF_LINE})*+"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_records(content: Column) -> Column:
    """Split file content into an array of records, dropping the byte order mark and blank lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, "\\A\ufeff", ""), F.lit(_RECORD), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, removing enclosing quotes and unescaping doubled quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record ends inside a quoted field."""
    return record.rlike(rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z')


def has_text_after_closing_quote(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field has a non-comma right after the closing quote."""
    return line.rlike(rf'\A{_INSIDE_QUOTES}"[^,]')


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(content, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)
