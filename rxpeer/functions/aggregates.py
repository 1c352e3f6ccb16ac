"""Sums that propagate missing amounts instead of skipping them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(x: str | Column) -> Column:
    """Sum over the group that is null when any summed value is null."""
    v = _col(x)
    return F.when(F.count_if(v.isNull()) == 0, F.sum(v))


def strict_sum_where(pred: Column, x: str | Column) -> Column:
    """Sum over the rows where pred holds: 0 with no such row, null if one has a null value.

    pred must never be null (see starts_with_any).
    """
    v = _col(x)
    return F.when(F.count_if(pred & v.isNull()) == 0, F.sum(F.when(pred, v).otherwise(F.lit(0))))


def lenient_sum(x: str | Column) -> Column:
    """Plain SQL sum: skips nulls, null only when every value is null."""
    return F.sum(_col(x))
