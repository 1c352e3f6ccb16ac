"""rxpeer: prescribing ratio measures and peer benchmarks on Spark.

Given monthly prescription totals per practice and presentation, a practice
register and measures defined by BNF code prefixes, rxpeer computes each
practice's monthly share of branded or high-cost products, unit costs, item
and spend trends, regional roll-ups and exact decile benchmarks. Every
function takes and returns lazy DataFrames; nothing is collected.
"""

from rxpeer.spec import (
    DESOGESTREL,
    STATIN,
    STATIN_DOCUMENTED,
    STATIN_SECTION,
    MeasureSpec,
)

__all__ = ["DESOGESTREL", "STATIN", "STATIN_DOCUMENTED", "STATIN_SECTION", "MeasureSpec"]
