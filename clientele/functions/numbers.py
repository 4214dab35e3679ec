"""Ratios and unit conversions that never fail on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_micros(c) -> Column:
    """Money stored in millionths of a unit, as a double in units."""
    return _col(c) / F.lit(MICROS_PER_UNIT)


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percentage(num, den) -> Column:
    """``100 * num / den``, NULL on a missing or zero divisor."""
    return ratio(num, den) * 100


def round_half_up_ratio(num, den, digits: int = 4) -> Column:
    """``num / den`` for non-negative counts, rounded half up to ``digits`` places.

    Integer arithmetic keeps exact halves exact: 57/800 is 0.07125 and
    rounds to 0.0713, which floating-point rounding can miss.
    """
    scale = 10 ** digits
    num, den = _col(num).cast("long"), _col(den).cast("long")
    q = F.when(den != 0, F.floor((num * (2 * scale) + den) / (den * 2)))
    return q / F.lit(float(scale))
