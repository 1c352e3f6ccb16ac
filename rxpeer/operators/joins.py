"""Joining fact-sized rows to small derived tables, such as one row per source file.

Spark broadcasts a join side on its estimated size, and the estimate of a
table derived from a large scan (the header line of each file, the files of a
batch) stays close to the size of that scan, so Spark would shuffle every fact
row by the join key instead. Keyed by file name, that puts every line of a file
into one task. These tables are counted first and broadcast when the count is
within a bound; beyond it the join is left to a shuffle join, in which adaptive
execution splits a key that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many rows are broadcast; a per-file row of headers and positions
# is a few hundred bytes, so the bound keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether small has at most max_rows rows; reads at most max_rows + 1 of them."""
    return small.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """small marked for broadcast when it has at most max_rows rows, else small unchanged.

    The count runs once, when the plan is built.
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small
