"""Unit costs of presentations and their high-cost labels."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpeer.functions.aggregates import strict_sum
from rxpeer.functions.arithmetic import exact_ratio, rounded_ratio
from rxpeer.functions.dates import month_on_or_after
from rxpeer.functions.predicates import starts_with_any


def unit_cost(extract_df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Cost per unit of each (bnf_code, bnf_name) from the cut-off month.

    total_cost and total_quantity are strict sums (null when a value is
    missing); cost_per_dosage is their ratio to 2 places, null on a zero or
    missing quantity. Ordered by code with the null code last, then name.
    """
    rows = extract_df.filter(month_on_or_after(cutoff))
    agg = rows.groupBy("bnf_code", "bnf_name").agg(
        strict_sum("actual_cost").alias("cost"), strict_sum("total_quantity").alias("qty"))
    out = agg.select(
        "bnf_code", "bnf_name",
        F.col("cost").cast(T.DoubleType()).alias("total_cost"),
        F.col("qty").cast(T.DoubleType()).alias("total_quantity"),
        rounded_ratio("cost", "qty", 2, num_scale=2, den_scale=3).alias("cost_per_dosage"))
    return out.orderBy(F.col("bnf_code").asc_nulls_last(), F.col("bnf_name").asc_nulls_last())


def classify(unit_costs: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
    """Add is_high_cost: the code starts with one of the prefixes; false for a null code."""
    return unit_costs.withColumn("is_high_cost", starts_with_any("bnf_code", prefixes))


def monthly_unit_cost(extract_df: DataFrame) -> DataFrame:
    """Cost per unit of each (bnf_code, bnf_name) in every month, to 4 places."""
    agg = extract_df.groupBy("bnf_code", "bnf_name", "date").agg(
        strict_sum("actual_cost").alias("cost"), strict_sum("total_quantity").alias("qty"))
    return agg.select(
        "bnf_code", "bnf_name", "date",
        F.col("cost").cast(T.DoubleType()).alias("total_cost"),
        F.col("qty").cast(T.DoubleType()).alias("total_quantity"),
        rounded_ratio("cost", "qty", 4, num_scale=2, den_scale=3).alias("cost_per_unit"))


def price_changes(monthly: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Presentation-months whose unit cost moved more than the threshold from the previous priced month.

    The window runs over one presentation's months, a group bounded by the span.
    """
    priced = monthly.filter(F.col("bnf_code").isNotNull() & F.col("cost_per_unit").isNotNull())
    w = Window.partitionBy("bnf_code", "bnf_name").orderBy("date")
    prev = priced.select(
        "bnf_code", "bnf_name", "date", "cost_per_unit",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("cost_per_unit").over(w).alias("previous_cost"))
    rel = F.col("cost_per_unit") / F.col("previous_cost") - F.lit(1.0)
    # Compared in decimals, so a move of exactly the threshold does not exceed it.
    new, old = (F.col(c).cast("decimal(18,6)") for c in ("cost_per_unit", "previous_cost"))
    moved = prev.filter((old > 0) & (F.abs(new - old) > old * F.lit(Decimal(str(threshold)))))
    return moved.select(
        "bnf_code", "bnf_name", "date", "previous_date", "previous_cost", "cost_per_unit",
        F.bround(F.lit(100.0) * rel, 2).alias("change_pct"))


def price_consistency(labelled: dict[str, DataFrame]) -> DataFrame:
    """Per code list and class: presentations, min and max unit cost, and whether the classes split cleanly.

    clean is true when the high class's cheapest unit cost exceeds the low
    class's dearest; null when a class is empty.
    """
    parts = []
    for name, df in labelled.items():
        parts.append(df.filter(F.col("cost_per_dosage").isNotNull())
                     .select(F.lit(name).alias("list"), "is_high_cost", "cost_per_dosage"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_class = rows.groupBy("list", "is_high_cost").agg(
        F.count(F.lit(1)).alias("presentations"),
        F.min("cost_per_dosage").alias("min_cost"),
        F.max("cost_per_dosage").alias("max_cost"))
    verdict = per_class.groupBy("list").agg(
        F.min(F.when(F.col("is_high_cost"), F.col("min_cost"))).alias("high_min"),
        F.max(F.when(~F.col("is_high_cost"), F.col("max_cost"))).alias("low_max"))
    verdict = verdict.select(
        "list", F.when(F.col("high_min").isNotNull() & F.col("low_max").isNotNull(),
                       F.col("high_min") > F.col("low_max")).alias("clean"))
    return per_class.join(verdict, "list").select(
        "list", "is_high_cost", "presentations", "min_cost", "max_cost", "clean")


def code_list_matches(facts: DataFrame, lists: dict[str, tuple[str, ...]]) -> DataFrame:
    """For each prefix of each list, how many distinct statin codes start with it.

    Distinct codes are expanded into their leading substrings and equi-joined
    to the prefix list; an equi-join back onto the list reports 0 for
    prefixes that match nothing.
    """
    from rxpeer.operators.library import match_codes
    spark = facts.sparkSession
    codes = (facts.filter((F.col("bnf_chapter") == 2) & (F.col("bnf_section") == 12)
                          & F.col("bnf_code").isNotNull())
             .select("bnf_code"))
    prefix_rows = [(name, p) for name, prefixes in lists.items() for p in dict.fromkeys(prefixes)]
    prefixes = spark.createDataFrame(prefix_rows, "list string, prefix string")
    hits = match_codes(codes, prefixes)
    counts = hits.groupBy("list", "prefix").agg(F.count(F.lit(1)).alias("matched_codes"))
    out = prefixes.join(counts, ["list", "prefix"], "left")
    return out.select("list", "prefix", F.length("prefix").cast("int").alias("prefix_length"),
                      F.coalesce(F.col("matched_codes"), F.lit(0)).cast("bigint")
                      .alias("matched_codes"))

def cost_per_item(extract_df: DataFrame) -> DataFrame:
    """Average cost per item per practice-month of the extract, to 2 places."""
    agg = extract_df.groupBy("practice", "date").agg(
        strict_sum("total_items").alias("items"), strict_sum("actual_cost").alias("cost"))
    return agg.withColumn("cost_per_item", rounded_ratio("cost", "items", 2, num_scale=2))


__all__ = ["unit_cost", "classify", "monthly_unit_cost", "price_changes", "price_consistency",
           "code_list_matches", "cost_per_item", "exact_ratio"]
