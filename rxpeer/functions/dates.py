"""Month dates built from the year and month columns."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_month(year: str = "year", month: str = "month") -> Column:
    """True when year and month can form a first-of-month date."""
    y, m = F.col(year), F.col(month)
    return y.isNotNull() & m.isNotNull() & y.between(1, 9999) & m.between(1, 12)


def month_date(year: str = "year", month: str = "month") -> Column:
    """First day of the row's month; null when year or month is missing or out of range."""
    return F.when(valid_month(year, month), F.make_date(F.col(year), F.col(month), F.lit(1)))


def _later_than(y: int, m: int, inclusive: bool, year: str, month: str) -> Column:
    # Written on the stored year and month so that Parquet can skip row groups;
    # a predicate on make_date(...) is not pushed into the scan.
    yc, mc = F.col(year), F.col(month)
    same_year = (mc >= m) if inclusive else (mc > m)
    return valid_month(year, month) & ((yc > y) | ((yc == y) & same_year))


def month_after(cutoff: datetime.date, year: str = "year", month: str = "month") -> Column:
    """Rows whose month date is strictly after the cut-off date."""
    return _later_than(cutoff.year, cutoff.month, False, year, month)


def month_on_or_after(cutoff: datetime.date, year: str = "year", month: str = "month") -> Column:
    """Rows whose month date is on or after the cut-off date."""
    return _later_than(cutoff.year, cutoff.month, cutoff.day == 1, year, month)
