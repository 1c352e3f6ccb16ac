"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, keys: list[str], seed: int, by: list[str]) -> DataFrame:
    """Adds `rank`, from 0 without gaps within each group of keys, in a seeded random order.

    The order depends on the columns `by` and the seed alone. Groups are cut
    into slots of the order; slots are counted first and ranked within, so
    no task sorts a whole group. Keys must not be null.
    """
    place = F.xxhash64(F.lit(seed), *by)
    rows = rows.withColumn("_place", place).withColumn("_slot", F.shiftrightunsigned("_place", 54))
    counts = rows.groupBy(*keys, "_slot").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_slot",
                           F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_slot").orderBy("_place", *by)
    return (rows.withColumn("_rank", F.row_number().over(within)).join(counts, [*keys, "_slot"])
            .withColumn("rank", F.col("_before") + F.col("_rank") - 1)
            .drop("_place", "_slot", "_before", "_rank"))
