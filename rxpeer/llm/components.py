"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.workspace import reused


def _large_star(links: DataFrame) -> DataFrame:
    # Each node hangs its larger neighbours on the smallest node it sees.
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    # Each node hangs itself and its smaller neighbours on the smallest of these.
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable node.

    links holds pairs (a, b) in either order; repeated pairs and links of a
    node to itself do no harm, and pairs with a null are ignored. Stars are
    rewired until nothing changes (a number of passes that grows with the
    logarithm of the graph's size); each pass is checkpointed, and only its
    row count and a checksum reach the driver.
    """
    links = reused(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = reused(_small_star(_large_star(links)))
    # Now every link leads straight to the smallest node of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct())
