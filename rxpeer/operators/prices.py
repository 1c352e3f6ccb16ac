"""Prices across practices and presentations: what cheaper buying would save, and where prices jump."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.functions.predicates import starts_with_any
from rxpeer.operators.extract import dated


def price_break_classes(extract: DataFrame, prefix_lists: dict[str, Iterable[str]]) -> DataFrame:
    """Codes proposed as high-cost because they lie above the widest gap in unit costs.

    The gap is the pair of neighbours, in order of unit cost, whose dearer one costs the
    greatest multiple of the cheaper one; at a tie, the dearer pair. Nothing is proposed without
    two different unit costs. Each of prefix_lists adds a column saying whether the code is on it.
    The table has one row per code of the catalogue, so its window is small.
    """
    sums = extract.where("bnf_code is not null and total_quantity is not null and actual_cost is not null").groupBy(
        "bnf_code").agg(F.sum("total_quantity").alias("quantity"), F.sum("actual_cost").alias("cost")).where(
        "quantity > 0 and cost > 0")
    unit = sums.select("bnf_code", (F.col("cost").cast("double") / F.col("quantity").cast("double")).alias("unit_cost"))
    order = Window.orderBy("unit_cost", "bnf_code")
    gaps = unit.select("unit_cost", (F.col("unit_cost") / F.lag("unit_cost").over(order)).alias("times"))
    dear = gaps.where("times > 1").agg(F.max_by("unit_cost", F.struct("times", "unit_cost")).alias("least")).select("least")
    return unit.select("bnf_code", "unit_cost",
                       F.coalesce(F.col("unit_cost") >= dear.scalar(), F.lit(False)).alias("proposed"),
                       *(starts_with_any("bnf_code", p).alias(name) for name, p in prefix_lists.items()))


def target_price_savings(facts: DataFrame, level: float = 0.1) -> DataFrame:
    """What each practice would save per drug and month at the price that the cheapest practices pay.

    A drug is a code's chemical and strength (characters 1-9 and 14-15), so brands and their
    generic share it. target_price is the `level` quantile, interpolated, of the practices' unit
    prices; savings below 0.0001 count as none.
    """
    rows = dated(facts).where("length(bnf_code) = 15 and total_quantity is not null and actual_cost is not null")
    paid = (rows.groupBy("practice", "date", F.expr("concat(left(bnf_code, 9), right(bnf_code, 2))").alias("drug"))
            .agg(F.sum("total_quantity").cast("decimal(28,3)").alias("quantity"),
                 F.sum("actual_cost").cast("decimal(28,2)").alias("cost")).where("quantity > 0")
            .withColumn("unit_price", F.col("cost").cast("double") / F.col("quantity").cast("double")))
    target = paid.groupBy("drug", "date").agg(F.percentile("unit_price", F.lit(level)).alias("target_price"))
    saving = F.col("cost").cast("double") - F.col("quantity").cast("double") * F.col("target_price")
    return paid.join(target, ["drug", "date"]).select(
        "practice", "date", "drug", "quantity", "cost", "unit_price", "target_price",
        F.when(saving >= 0.0001, saving).otherwise(0.0).alias("saving"))
