"""UK postcode normalization and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import WHITESPACE

_SHAPE = r"\A[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}\z"
_INWARD_LENGTH = 3


def normalize_postcode(text: Column) -> Column:
    """Uppercase the postcode and remove all whitespace so that formatting variants match."""
    return F.upper(F.regexp_replace(text, f"[{WHITESPACE}]+", ""))


def postcode_parts(normalized: Column) -> dict[str, Column]:
    """Validate a normalized postcode's format and, if valid, derive its canonical form, area, district and sector.

    `QV1A2BD` has canonical form `QV1A 2BD`, area `QV`, district `QV1A` and sector `QV1A 2`.
    """
    is_valid = F.coalesce(normalized.rlike(_SHAPE), F.lit(False))
    code = F.when(is_valid, normalized)
    district = F.left(code, F.length(code) - _INWARD_LENGTH)
    return {
        "is_valid": is_valid,
        "canonical_code": F.concat(
            district, F.lit(" "), F.substring(code, -_INWARD_LENGTH, _INWARD_LENGTH)
        ),
        "area": F.regexp_extract(code, "^[A-Z]+", 0),
        "district": district,
        "sector": F.concat(district, F.lit(" "), F.substring(code, -_INWARD_LENGTH, 1)),
    }
