"""Top-k lists and rankings within a month.

Ranking windows are followed by a filter on the rank, which Spark turns
into a per-partition group limit before the shuffle, so only the top rows
of each group travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.operators.extract import dated


def top_spend_presentations(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest presentation codes of each month (cost summed, nulls skipped)."""
    per_code = (dated(facts).filter(F.col("bnf_code").isNotNull())
                .groupBy("date", "bnf_code").agg(F.sum("actual_cost").alias("actual_cost")))
    w = Window.partitionBy("date").orderBy(F.col("actual_cost").desc_nulls_last(), "bnf_code")
    ranked = per_code.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("date", "rank", "bnf_code", "actual_cost")


def top_brand_spend_practices(registered: DataFrame, k: int = 5) -> DataFrame:
    """The k registered practices spending most on the numerator product per (LCG, date)."""
    w = (Window.partitionBy("LCG", "date")
         .orderBy(F.col("numerator_spend").desc_nulls_last(), F.col("practice").asc_nulls_last()))
    ranked = registered.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "LCG", "date", "rank", "practice", "numerator_spend", "measure")


def region_rank_by_month(region_df: DataFrame) -> DataFrame:
    """Regions ranked by item share each month, highest first; ties share a rank."""
    rows = region_df.filter(F.col("measure").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("measure").desc())
    return rows.select(
        "date", "LCG", "measure", F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("date")).cast("int").alias("regions"))
