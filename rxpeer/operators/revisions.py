"""Releases and reissues: which published lines are current, and what reissues changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import strict_sum
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.schemas import PRESCRIBING_COLUMNS

PRACTICE_MONTH = ("practice", "year", "month")
RELEASE = (*PRACTICE_MONTH, "published_at")


def latest_release_keys(facts: DataFrame) -> DataFrame:
    """The latest published_at of each practice-month (null parts are their own value)."""
    return facts.groupBy(*PRACTICE_MONTH).agg(F.max("published_at").alias("latest_published_at"))


def latest_revision(facts: DataFrame, columns=PRESCRIBING_COLUMNS,
                    releases: DataFrame | None = None) -> DataFrame:
    """Keep each practice-month's rows from its latest release only, unchanged and with repeats.

    Only practice-months published more than once have rows to drop. They are
    few, so they are broadcast (after counting them) and the fact rows stay
    where they are; beyond the bound, a shuffle join does the same.

    releases, if given, names every release in facts (the columns of RELEASE), so
    that the facts are not read just to find those published more than once.
    """
    reissued = (facts if releases is None else releases).groupBy(*PRACTICE_MONTH).agg(
        F.max("published_at").alias("latest_published_at"),
        F.min("published_at").alias("first_published_at")).where(
        "first_published_at < latest_published_at").drop("first_published_at")
    reissued = bounded_broadcast(reissued.select(
        *(F.col(c).alias(f"_{c}") for c in PRACTICE_MONTH), "latest_published_at"))
    cond = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PRACTICE_MONTH]
    cond.append(F.col("published_at") < F.col("latest_published_at"))
    return facts.join(reissued, cond, "left_anti").select(*columns)


def revision_log(facts: DataFrame) -> DataFrame:
    """One row per (year, month, published_at): contents of each release and its revision number."""
    per_release = facts.groupBy("year", "month", "published_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("practice").alias("practices"),
        F.coalesce(F.sum("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.sum("actual_cost"), F.lit(0)).cast("decimal(28,2)").alias("actual_cost"))
    # One (year, month) has a handful of releases, so this window is tiny.
    w = Window.partitionBy("year", "month").orderBy("published_at")
    out = per_release.withColumn("revision", F.row_number().over(w).cast("int"))
    return out.select("year", "month", "published_at", "revision",
                      (F.col("revision") > 1).alias("is_reissue"),
                      "rows", "practices", "total_items", "actual_cost")


def reissue_impact(facts: DataFrame) -> DataFrame:
    """Practice-months published more than once: first-published totals against the latest."""
    keyed = facts.filter(F.col("practice").isNotNull() & F.col("year").isNotNull()
                         & F.col("month").isNotNull())
    per_release = keyed.groupBy(*PRACTICE_MONTH, "published_at").agg(
        strict_sum("total_items").alias("items"), strict_sum("actual_cost").alias("cost"))
    per_pm = per_release.groupBy(*PRACTICE_MONTH).agg(
        F.count(F.lit(1)).alias("releases"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("latest_published_at"),
        F.min_by(F.struct("items", "cost"), "published_at").alias("first"),
        F.max_by(F.struct("items", "cost"), "published_at").alias("latest"))
    out = per_pm.filter(F.col("releases") >= 2)
    return out.select(
        *PRACTICE_MONTH, "first_published_at", "latest_published_at",
        F.col("first.items").alias("first_items"), F.col("latest.items").alias("latest_items"),
        (F.col("latest.items") - F.col("first.items")).alias("items_change"),
        F.col("first.cost").alias("first_cost"), F.col("latest.cost").alias("latest_cost"))
