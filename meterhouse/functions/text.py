"""String cleaning and normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's `trim` only removes spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace."""
    # Trimming with a large character set is slow, so skip it when both ends are visible ASCII characters.
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def strip_lower(text: Column) -> Column:
    """Strip whitespace and convert to lowercase."""
    return F.lower(strip(text))


def strip_upper(text: Column) -> Column:
    """Strip whitespace and convert to uppercase."""
    return F.upper(strip(text))


def capitalize(text: Column) -> Column:
    """Capitalize the first character and lowercase the rest: `MARY ANN` gives `Mary ann`."""
    first_char = F.substring(text, 1, 1)
    # Lowercase before slicing, since a letter's lowercase form can depend on adjacent characters.
    return F.concat(
        F.initcap(first_char),
        F.substr(F.lower(text), F.length(F.lower(first_char)) + 1),
    )


def strip_capitalize(text: Column) -> Column:
    """Strip whitespace and capitalize."""
    return capitalize(strip(text))


def equals_normalized(text: Column, expected: str) -> Column:
    """Compare the text to `expected`, ignoring case and surrounding whitespace. Null input returns null."""
    return (text == expected) | (strip_lower(text) == expected.lower())


def null_if_in(text: Column, markers: Sequence[str]) -> Column:
    """Replace text that exactly matches one of the markers with null."""
    return F.when(~text.isin(*markers), text)
