"""Sums and means of doubles with exact decimal rounding.

As doubles, 20.00 and 20.01 average to just below 20.005, and the last digit of a sum depends on
row order. Decimal columns avoid this, but are slow to aggregate and overflow on outliers.
Instead, each value is split into an integer part and three groups of nine fractional digits, which are
summed as integers. This preserves every digit of any double of magnitude 1e-10 or more. Results are exact
for up to four billion values whose integer parts sum to less than 2**53; larger sums have double precision.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = ("whole", "nanos", "attos", "rontos")

_BILLION = 10**9
# Integer parts are scaled down by this factor, which is lossless and prevents sums from overflowing.
_HEADROOM = 2.0**64
# Below this magnitude, a double can distinguish values 1e-9 apart.
_NANO_PRECISION_LIMIT = 1e6
# At or above this magnitude, a double has no fractional part.
_FRACTIONAL_PRECISION_LIMIT = 2.0**52


def parts(value: Column) -> dict[str, Column]:
    """Split the value into its `PARTS`, keyed by name. Each part must be summed separately."""
    magnitude, whole = F.abs(value), F.rint(value)
    fits_nanos = (magnitude < _NANO_PRECISION_LIMIT) & (
        F.rint(value * _BILLION) / _BILLION == value
    )
    large_value_fraction = value.cast("decimal(34,17)") - whole.cast("decimal(17,0)")
    fraction = F.when(
        magnitude < 1, value.cast("decimal(28,27)") - whole.cast("decimal(1,0)")
    )
    fraction = fraction.otherwise(large_value_fraction.cast("decimal(28,27)")).cast(
        "decimal(27,27)"
    )
    nanos = (fraction * F.lit(_BILLION).cast("decimal(10,0)")).cast("decimal(27,18)")
    sub_nanos = (
        (nanos % 1).cast("decimal(18,18)") * F.lit(_BILLION**2).cast("decimal(19,0)")
    ).cast("long")

    def select_digits(fast: Column, precise: Column) -> Column:
        return (
            F.when(fits_nanos, fast)
            .when(magnitude < _FRACTIONAL_PRECISION_LIMIT, precise)
            .otherwise(0)
            .cast("long")
        )

    return {
        "whole": whole / _HEADROOM,
        "nanos": select_digits(
            F.rint((value - whole) * _BILLION).cast("long"), nanos.cast("long")
        ),
        "attos": _integer_divide(select_digits(F.lit(0), sub_nanos), _BILLION),
        "rontos": select_digits(F.lit(0), sub_nanos) % _BILLION,
    }


def rounded_sum(
    sums: Mapping[str, Column], places: int, times: Column | int = 1
) -> Column:
    """Multiply the summed parts by the integer `times` and round to `places` decimals, half away from zero."""
    return _round_quotient(
        sums["whole"] * times, _half_billionths(sums, times), F.lit(1), places
    )


def rounded_mean(sums: Mapping[str, Column], count: Column, places: int) -> Column:
    """Divide the summed parts by `count` and round to `places` decimals, half away from zero. Always finite."""
    mean = _round_quotient(
        sums["whole"], _half_billionths(sums, 1), F.greatest(count, F.lit(1)), places
    )
    return F.when(F.abs(mean) < math.inf, mean).otherwise(
        F.signum(sums["whole"]) * sys.float_info.max
    )


def round_half_away(value: Column, places: int) -> Column:
    """Round a value's decimal representation half away from zero: 1.005 gives 1.01, and -1.005 gives -1.01."""
    return F.round(value, places) + 0.0


def _half_billionths(sums: Mapping[str, Column], times: Column | int) -> Column:
    """Return the sum of the fractional parts in half-billionths.

    An odd result represents any value strictly between the adjacent even ones, where no rounding tie can occur.
    """
    sub_nanos = (
        sums["attos"].cast("decimal(19,0)") * _BILLION + sums["rontos"]
    ) * times
    carry = 2 * _integer_divide(sub_nanos, _BILLION**2) + F.signum(
        sub_nanos % _BILLION**2
    ).cast("long")
    return 2 * sums["nanos"] * times + F.when(
        (sums["attos"] == 0) & (sums["rontos"] == 0), 0
    ).otherwise(carry)


def _round_quotient(
    whole: Column, half_billionths: Column, divisor: Column, places: int
) -> Column:
    scale = 10**places
    quotient = F.rint(whole / divisor * _HEADROOM)
    remainder = F.when(
        F.abs(quotient) < _FRACTIONAL_PRECISION_LIMIT,
        (whole * _HEADROOM - quotient * divisor).cast("long"),
    )
    residual = remainder * (2 * _BILLION) + half_billionths
    half_step = divisor.cast("long") * (_BILLION // scale)
    # Round ties up for positive results and down for negative ones.
    shifted = (
        residual
        + half_step
        - (quotient * scale + residual / (2 * half_step) < 0).cast("long")
    )
    scaled_fraction = _integer_divide(
        shifted - F.pmod(shifted, 2 * half_step), 2 * half_step
    )
    # Adding zero normalizes -0.0 to 0.0.
    rounded = (quotient * scale + scaled_fraction) / scale + 0.0
    return F.coalesce(rounded, quotient)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
