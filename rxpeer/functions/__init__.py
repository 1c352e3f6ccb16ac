"""Column expressions shared by the operators: dates, prefixes, sums, shares.

All of them are built from native Spark functions, so Catalyst sees through
them, pushes what it can into the scan and keeps them in generated code.
"""

from rxpeer.functions.aggregates import strict_sum, strict_sum_where
from rxpeer.functions.arithmetic import percent_share, rounded_ratio
from rxpeer.functions.dates import month_date, month_on_or_after, month_after, valid_month
from rxpeer.functions.predicates import starts_with_any, hierarchy_is

__all__ = [
    "strict_sum", "strict_sum_where", "percent_share", "rounded_ratio",
    "month_date", "month_on_or_after", "month_after", "valid_month",
    "starts_with_any", "hierarchy_is",
]
