"""Shares and ratios with half-to-even rounding and null on a zero denominator.

Decimal operands are scaled to whole numbers before they become doubles, so
the quotient is rounded once, from exact operands. Rounding uses bround
(half-to-even), which differs from round on exact ties such as 1/64 = 1.5625%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(c: Column, scale: int) -> Column:
    # A decimal with `scale` places times 10**scale is a whole number, exact as a double.
    return (c * F.lit(10 ** scale)).cast(T.DoubleType())


def exact_ratio(num: str | Column, den: str | Column, num_scale: int = 0, den_scale: int = 0,
                factor: int = 1) -> Column:
    """factor × num / den as a double, null when den is 0 or null.

    num_scale and den_scale are the decimal places of the operands (0 for
    integers); both are brought to whole numbers first.
    """
    scale = max(num_scale, den_scale)
    n = _whole(_col(num), scale) * F.lit(float(factor))
    d = _whole(_col(den), scale)
    return F.try_divide(n, d)


def rounded_ratio(num: str | Column, den: str | Column, places: int, num_scale: int = 0,
                  den_scale: int = 0, factor: int = 1) -> Column:
    """factor × num / den rounded half-to-even; null when den is 0 or null."""
    return F.bround(exact_ratio(num, den, num_scale, den_scale, factor), places)


def percent_share(num: str | Column, den: str | Column, scale: int = 0, places: int = 3) -> Column:
    """100 × num / den rounded half-to-even to 3 places; null when den is 0 or null."""
    return rounded_ratio(num, den, places, scale, scale, factor=100)
