"""Lenient duration parsing and the half-up rounding of daily means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal as a trip duration may be written: optional sign, digits
# with an optional point (or a point and digits), an optional exponent and an
# optional d/f type suffix, surrounded by control characters or spaces
# (U+0000..U+0020), which are trimmed.  Grouped digits ("1,234.0"), "nan",
# "inf", "N/A" and words are not literals.
_PAD = r"[\x00-\x20]*"
DECIMAL_LITERAL = rf"^{_PAD}[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?{_PAD}\z"


def is_decimal_literal(c: Column) -> Column:
    """True when the text reads as a decimal literal (null text gives null)."""
    return c.rlike(DECIMAL_LITERAL)


def decimal_literal_value(c: Column) -> Column:
    """The double value of text already known to be a decimal literal."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[dDfF]?[\x00-\x20]*\z", "").try_cast("double")


def round_half_up(c: Column, places: int = 2) -> Column:
    """``floor(x * 10^p + 0.5) / 10^p`` in double arithmetic; NaN gives 0.0.

    Unlike ``round``, halves go toward positive infinity and the scaling is
    binary, so 1.005 gives 1.0, 0.125 gives 0.13 and -0.125 gives -0.12.
    The floor is taken as ``y - pmod(y, 1)`` to stay in doubles for any
    magnitude; infinities pass through unchanged.
    """
    scale = float(10 ** places)
    y = c * F.lit(scale) + F.lit(0.5)
    floored = F.when(F.isnan(y) | (F.abs(y) == float("inf")), y).otherwise(y - F.pmod(y, F.lit(1.0)))
    return F.when(F.isnan(c), F.lit(0.0)).otherwise(floored / F.lit(scale))


# A double's sum depends on the order of the rows; sums of whole numbers do not.
_PART = float(1 << 26)
_HUGE = float(1 << 40)


def sum_parts(x: Column) -> dict[str, Column]:
    """``x`` in parts whose sums are the same in every order: whole numbers, and 52 binary places in two halves.

    Numbers from 2 ** 40 on are left in a part of their own.
    """
    usual = F.when(F.abs(x) < _HUGE, x).otherwise(0.0)
    places = (usual - F.floor(usual)) * _PART
    return {"whole": F.floor(usual), "places": F.floor(places), "more_places": F.floor((places - F.floor(places)) * _PART),
            "huge": F.when(F.abs(x) < _HUGE, 0.0).otherwise(x)}


SUM_PARTS = ("whole", "places", "more_places", "huge")


def total_of_parts(sums: dict[str, Column]) -> Column:
    """The sum as a double, from the sums of the parts."""
    return sums["whole"] + (sums["places"] + sums["more_places"] / _PART) / _PART + sums["huge"]


def steady_sum(x: Column, times: Column | None = None) -> Column:
    """The sum of ``x`` (each ``times`` times), with the same bits however the rows are ordered and dealt to tasks."""
    return total_of_parts({name: F.sum(part if times is None else part * times) for name, part in sum_parts(x).items()})
