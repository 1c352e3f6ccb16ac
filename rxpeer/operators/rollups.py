"""Monthly, regional and annual roll-ups of practice-month measures.

Everything here reads practice-month rows, so its input is already reduced
from fact size to practices × months. Ratios are always ratios of summed
components, never means of practice ratios.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import lenient_sum, strict_sum
from rxpeer.functions.arithmetic import percent_share
from rxpeer.operators.extract import dated
from rxpeer.schemas import MEASURE_COMPONENTS
from rxpeer.workspace import reused


def total(c: str):
    """Strict sum of a practice-level column, keeping the component's type.

    Spend components are DECIMAL(28,2); summing them again would widen to
    DECIMAL(38,2), so the total is brought back to the component precision.
    """
    s = strict_sum(c)
    if c.endswith("_spend"):
        s = s.cast("decimal(28,2)")
    return s.alias(c)


def since(df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Rows whose date is on or after the cut-off."""
    return df.filter(F.col("date") >= F.lit(cutoff))


def trend(registered: DataFrame, metric: str, cutoff: datetime.date) -> DataFrame:
    """Long-form monthly totals of one metric ('items' or 'spend') from the cut-off.

    Two rows per date, stat numerator_<metric> and denominator_<metric>; a sum
    is null when any practice's value is null, and null sums are kept.
    """
    cols = [f"numerator_{metric}", f"denominator_{metric}"]
    monthly = since(registered, cutoff).groupBy("date").agg(
        *[total(c) for c in cols])
    return monthly.unpivot("date", cols, "stat", metric)


def spend_wide(registered: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Monthly numerator and denominator spend side by side with the spend share."""
    monthly = since(registered, cutoff).groupBy("date").agg(
        total("numerator_spend"), total("denominator_spend"))
    return monthly.withColumn(
        "spend_share", percent_share("numerator_spend", "denominator_spend", scale=2))


def _component_totals() -> list:
    return [total(c) for c in MEASURE_COMPONENTS]


def region_measure(registered: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Item and spend shares per (date, LCG) from the cut-off, ordered by date.

    LCG is grouped as exact text, so a variant with a trailing space is its
    own region and a null region its own group.
    """
    out = since(registered, cutoff).groupBy("date", "LCG").agg(*_component_totals())
    out = out.withColumns({
        "measure": percent_share("numerator_items", "denominator_items"),
        "measure_spend": percent_share("numerator_spend", "denominator_spend", scale=2),
    })
    return out.orderBy("date", F.col("LCG").asc_nulls_last())


def national_measure(registered: DataFrame, measure_name: str) -> DataFrame:
    """System-wide monthly item share of one measure, with the count of practices."""
    out = registered.groupBy("date").agg(
        F.count(F.lit(1)).alias("practices"),
        total("numerator_items"), total("denominator_items"))
    return out.select(
        F.lit(measure_name).alias("measure_name"), "date", "practices",
        "numerator_items", "denominator_items",
        percent_share("numerator_items", "denominator_items").alias("measure"))


def region_rolling_3m(region_df: DataFrame) -> DataFrame:
    """Three-calendar-month rolling item share per region.

    The frame is a range over a month index, so a missing month contributes
    nothing rather than stretching the window. Each region's series holds
    one row per month, a group bounded by the length of the time span.
    """
    idx = F.year("date") * 12 + F.month("date")
    w = Window.partitionBy("LCG").orderBy("month_index").rangeBetween(-2, 0)
    df = region_df.select("LCG", "date", "numerator_items", "denominator_items",
                          idx.alias("month_index"))

    def strict_window_sum(c):
        return F.when(F.count_if(F.col(c).isNull()).over(w) == 0, F.sum(c).over(w))

    out = df.select(
        "LCG", "date",
        F.count(F.lit(1)).over(w).cast("int").alias("months_used"),
        strict_window_sum("numerator_items").alias("numerator_items"),
        strict_window_sum("denominator_items").alias("denominator_items"))
    return out.withColumn("measure_3m", percent_share("numerator_items", "denominator_items"))


def practice_annual(registered: DataFrame) -> DataFrame:
    """Calendar-year components and item share per practice."""
    out = registered.groupBy("practice", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("months"), *_component_totals())
    return out.withColumn("measure", percent_share("numerator_items", "denominator_items"))


def chapter_spend_by_month(facts: DataFrame) -> DataFrame:
    """Cost and items per (bnf_chapter, date) with each chapter's share of the month's cost.

    The month total comes from a second, tiny aggregate over the checkpointed chapter
    rows joined back on date, so the facts are read once.
    """
    per_chapter = reused(dated(facts).groupBy("bnf_chapter", "date").agg(
        lenient_sum("total_items").alias("total_items"),
        lenient_sum("actual_cost").alias("actual_cost")))
    month_total = per_chapter.groupBy("date").agg(F.sum("actual_cost").alias("month_cost"))
    joined = per_chapter.join(month_total, "date")
    return joined.select(
        "bnf_chapter", "date", "total_items", "actual_cost",
        percent_share("actual_cost", "month_cost", scale=2).alias("cost_share"))


def spend_rollup_region_chapter(facts: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Registered practices' cost rolled up LCG > bnf_chapter > year with subtotals.

    The fact side is first reduced to (practice, chapter, year) with a partial
    aggregate, then joined to the register and rolled up; grouping_id tells a
    rolled-up null from a genuine one.
    """
    base = (facts.filter(F.col("year").isNotNull() & F.col("practice").isNotNull())
            .groupBy("practice", "bnf_chapter", "year")
            .agg(F.sum("actual_cost").alias("actual_cost")))
    reg = practices_df.select("PracNo", "LCG")
    joined = base.join(reg, base["practice"] == reg["PracNo"], "inner")
    rolled = joined.rollup("LCG", "bnf_chapter", "year").agg(
        F.sum("actual_cost").alias("actual_cost"),
        F.grouping_id("LCG", "bnf_chapter", "year").alias("gid"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select("LCG", "bnf_chapter", "year", level.cast("int").alias("level"),
                         F.col("actual_cost").cast("decimal(28,2)").alias("actual_cost"))
