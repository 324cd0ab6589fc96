"""Exact decimal arithmetic and half-up rounding.

Binary doubles round 2.675 down and means of doubles drift; money and the
reported means are therefore summed as decimals and divided once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c, precision: int = 28, scale: int = 6) -> Column:
    return _c(c).cast(f"decimal({precision},{scale})")


def round_half_up(c, places: int, out_type: str | None = None) -> Column:
    """Round a decimal (or a double through its decimal text) half away from zero."""
    r = F.round(_c(c), places)
    return r.cast(out_type) if out_type else r


def ratio_half_up(total, count, places: int, out_type: str, scale: int = 6, divisor: int = 1) -> Column:
    """``total`` (at most ``scale`` decimals) / (``count`` * ``divisor``), rounded half-up once; NULL over no values.

    Both are compared as whole numbers, so a mean just below a half is never rounded up.
    """
    whole = lambda x: x.cast("decimal(38,0)")
    total, count = whole(_c(total) * F.lit(10 ** scale)), _c(count)
    unit = whole(count * F.lit(divisor * 10 ** (scale - places)))
    twice = whole(F.abs(total) * 2 + unit)
    steps = whole((twice - twice % whole(unit * 2)) / whole(unit * 2)).cast("decimal(20,0)")
    mean = F.when(total < 0, -steps).otherwise(steps) * F.lit(Decimal(1).scaleb(-places))
    return F.when(count > 0, mean).cast(out_type)


def mean_half_up(c, places: int, out_type: str, scale: int = 6, divisor: int = 1) -> Column:
    """The mean of a column divided by ``divisor``, rounded half-up once; NULL over no values."""
    v = as_decimal(c, 28, scale)
    return ratio_half_up(F.sum(v), F.count(v), places, out_type, scale, divisor)


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 over no rows (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
