"""What drives a change in spend: prices, volumes, or products that came and went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.operators.revisions import PRACTICE_MONTH, latest_revision


def spend_change_drivers(facts: DataFrame) -> DataFrame:
    """Per BNF section and year: spend, the year before's, and the three effects that explain the change.

    A code bought in both years changes spend by its price (at this year's
    volume) and by its volume (at last year's price); everything else is other_effect.
    Each code-year sum is dealt to its own year and to the next one, so the two
    years meet in an aggregate and the facts are read once. Years are compared only
    if the table has facts in both.
    """
    needed = ("bnf_code", "total_quantity", "actual_cost")
    rows = latest_revision(facts, (*PRACTICE_MONTH, *needed)).filter(
        F.col("month").between(1, 12) & F.col("year").isNotNull()).dropna(subset=list(needed))
    per_code = rows.groupBy("bnf_code", F.col("year").cast("bigint").alias("year")).agg(
        F.sum("actual_cost").alias("cost"), F.sum("total_quantity").alias("quantity"))
    years = F.explode(F.array(*(F.struct((F.col("year") + i).alias("year"), F.lit(i == 0).alias("now"))
                                for i in (0, 1))))

    def part(c: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))

    pairs = per_code.select("bnf_code", "cost", "quantity", years.alias("y")).select(
        "bnf_code", "cost", "quantity", "y.*").groupBy("bnf_code", "year").agg(
        part("cost", True).alias("c1"), part("quantity", True).alias("q1"),
        part("cost", False).alias("c0"), part("quantity", False).alias("q0"),
        F.max("now").alias("has_now"), F.max(~F.col("now")).alias("has_before"))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    c0, c1, q0, q1 = (F.col(c).cast("double") for c in ("c0", "c1", "q0", "q1"))
    at_old_price = F.when(both, q1 * F.try_divide(c0, q0))

    def effect(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    sections = pairs.groupBy(F.substring("bnf_code", 1, 4).alias("section"), "year").agg(
        F.sum("c0").cast("decimal(28,2)").alias("previous_spend"),
        F.sum("c1").cast("decimal(28,2)").alias("spend"),
        effect(c1 - at_old_price).alias("price_effect"),
        effect(at_old_price - F.when(both, c0)).alias("volume_effect"),
        F.sum(F.when(both, F.lit(0)).otherwise(F.col("c1") - F.col("c0"))).cast("decimal(28,2)").alias("other_effect"),
        F.max("has_now").alias("has_now"), F.max("has_before").alias("has_before"))
    # One row per section and year is left, so this window is tiny.
    year = Window.partitionBy("year")
    known = sections.withColumn("known", F.max("has_now").over(year) & F.max("has_before").over(year))
    return known.filter("known").select(
        "section", F.col("year").cast("int").alias("year"), "previous_spend", "spend",
        "price_effect", "volume_effect", "other_effect")
