"""Every measure of a prefix table computed by one generic job.

A measure table lists, per measure name, numerator and denominator code
prefixes. Matching codes to prefixes is done on the distinct codes only: each
code is expanded into its own leading substrings, which are equi-joined to
the prefix table. The code-to-measure map that results is the size of the
presentation catalogue, and the fact rows meet it in an ordinary equi-join
on bnf_code, with no non-equi join over fact-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import strict_sum_where
from rxpeer.functions.arithmetic import percent_share
from rxpeer.operators.extract import dated
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.operators.rollups import total
from rxpeer.workspace import reused
from rxpeer.schemas import MEASURE_COMPONENTS


def code_prefixes(codes: DataFrame, code_col: str = "bnf_code") -> DataFrame:
    """(code, prefix) for every leading substring, the empty one included, of each distinct non-null code."""
    c = F.col(code_col)
    return (codes.filter(c.isNotNull())
            .select(code_col, F.explode(F.sequence(F.lit(0), F.length(c))).alias("n"))
            .select(code_col, F.substring(c, F.lit(1), F.col("n")).alias("prefix")))


def match_codes(codes: DataFrame, prefixes: DataFrame, code_col: str = "bnf_code") -> DataFrame:
    """All (code, prefix row) pairs where the code starts with the prefix, via an equi-join."""
    return code_prefixes(codes.select(code_col).distinct(), code_col).join(prefixes, "prefix")


def code_roles(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """One row per (bnf_code, measure_name) the code takes part in, with its roles.

    Repeated prefixes and several matching prefixes of one role collapse, so
    a code counts once per role.
    """
    prefixes = measure_prefixes.select(
        F.col("measure").alias("measure_name"), "role", "prefix").distinct()
    hits = match_codes(facts, prefixes)
    return hits.groupBy("bnf_code", "measure_name").agg(
        F.max(F.col("role") == "numerator").alias("is_numerator"),
        F.max(F.col("role") == "denominator").alias("is_denominator"))


def library_practice_measure(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """Per (measure_name, practice, date) with a numerator or denominator row: sums and share.

    The code-to-measure map is computed once and checkpointed; it is the size
    of the presentation catalogue, so it is broadcast (behind a row count) and
    the fact rows meet it without being shuffled by code.
    """
    rows = dated(facts)
    roles = bounded_broadcast(reused(code_roles(rows, measure_prefixes)))
    joined = rows.join(roles, "bnf_code")
    num = F.coalesce(F.col("is_numerator"), F.lit(False))
    den = F.coalesce(F.col("is_denominator"), F.lit(False))
    agg = joined.groupBy("measure_name", "practice", "date").agg(
        strict_sum_where(num, "total_items").alias("numerator_items"),
        strict_sum_where(den, "total_items").alias("denominator_items"),
        strict_sum_where(num, "actual_cost").alias("numerator_spend"),
        strict_sum_where(den, "actual_cost").alias("denominator_spend"))
    return agg.withColumn("measure", percent_share("numerator_items", "denominator_items"))


def registered_library(library: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Library measure rows of registered practices, with their LCG."""
    reg = practices_df.select("PracNo", "LCG")
    joined = library.join(reg, library["practice"] == reg["PracNo"], "inner")
    return joined.drop("PracNo")


def library_region_measure(library: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Every measure per (measure_name, LCG, date) as ratios of summed components."""
    per = registered_library(library, practices_df).groupBy("measure_name", "LCG", "date").agg(
        *[total(c) for c in MEASURE_COMPONENTS])
    return per.withColumns({
        "measure_value": percent_share("numerator_items", "denominator_items"),
        "measure_spend": percent_share("numerator_spend", "denominator_spend", scale=2),
    })


def prefix_check(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """Every listed (measure_name, role, prefix) checked against the codes in use.

    matched_codes counts the distinct codes under the prefix; a prefix is redundant
    if a shorter one of the same measure and role covers it; outside_denominator
    counts a numerator prefix's codes that no denominator prefix of the measure
    covers, which would let a share exceed 100%.
    """
    keys = ["measure_name", "role", "prefix"]
    listed = measure_prefixes.select(F.col("measure").alias("measure_name"), "role", "prefix").groupBy(
        *keys).agg(F.count(F.lit(1)).alias("times_listed"))
    hits = match_codes(facts, listed.select(*keys))
    covered = hits.filter("role = 'denominator'").select("measure_name", "bnf_code").distinct().withColumn(
        "covered", F.lit(True))
    counts = hits.join(covered, ["measure_name", "bnf_code"], "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(F.col("covered").isNull()).alias("outside"))
    shorter = code_prefixes(listed.select("prefix").distinct().withColumnRenamed("prefix", "longer"), "longer")
    redundant = (listed.select("measure_name", "role", F.col("prefix").alias("longer"))
                 .join(shorter.filter("prefix <> longer"), "longer")
                 .join(listed.select(*keys), keys, "left_semi")
                 .select("measure_name", "role", F.col("longer").alias("prefix")).distinct()
                 .withColumn("redundant", F.lit(True)))
    out = listed.join(counts, keys, "left").join(redundant, keys, "left")
    return out.select(
        *keys, "times_listed", F.coalesce("matched", F.lit(0)).alias("matched_codes"),
        F.coalesce("redundant", F.lit(False)).alias("redundant"),
        F.when(F.col("role") == "numerator", F.coalesce("outside", F.lit(0))).alias("outside_denominator"))


def brand_prefixes(measure_prefixes: DataFrame) -> DataFrame:
    """(measure_name, prefix) of the numerator prefixes that list branded products: their 10th character is 'B'."""
    brands = measure_prefixes.filter((F.col("role") == "numerator") & (F.substring("prefix", 10, 1) == "B"))
    return brands.select(F.col("measure").alias("measure_name"), "prefix").distinct()


def brand_codes(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """(measure_name, bnf_code) of the branded products in each measure's numerator."""
    return match_codes(facts, brand_prefixes(measure_prefixes)).select("measure_name", "bnf_code").distinct()


def measure_vintages(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """Every measure of every month as it stood after each release and reissue of that month.

    After a release, each practice counts with its latest rows published until then. A practice's
    rows thus count from their own publication to its next one, so each set of rows is added at
    one time and taken away at another, and running totals give all vintages at once.
    """
    rows = dated(facts)
    roles = bounded_broadcast(reused(code_roles(rows, measure_prefixes)))
    key = ["practice", "date"]
    later = Window.partitionBy(*key).orderBy("published_at")
    releases = reused(rows.select(*key, "published_at").distinct().withColumn(
        "replaced_at", F.lead("published_at").over(later)))
    items = F.coalesce("total_items", F.lit(0))
    sums = rows.join(roles, "bnf_code").groupBy("measure_name", *key, "published_at").agg(
        F.sum(F.when(F.col("is_numerator"), items).otherwise(0)).alias("num"),
        F.sum(F.when(F.col("is_denominator"), items).otherwise(0)).alias("den"),
        F.count(F.lit(1)).alias("n")).join(releases, [*key, "published_at"])
    figures = ("num", "den", "n")
    changes = sums.select("measure_name", "date", F.inline(F.array(
        F.struct(F.col("published_at").alias("at"), *figures),
        F.struct(F.col("replaced_at").alias("at"), *((-F.col(c)).alias(c) for c in figures))))).where(
        "at is not null").groupBy("measure_name", "date", "at").agg(*(F.sum(c).alias(c) for c in figures))
    # From here on, rows are measures x releases of a month.
    changes = reused(changes)
    grid = changes.select("measure_name", "date").distinct().join(
        releases.select("date", F.col("published_at").alias("at")).distinct(), "date")
    so_far = Window.partitionBy("measure_name", "date").orderBy("at")
    totals = grid.join(changes, ["measure_name", "date", "at"], "left").select(
        "measure_name", "date", F.col("at").alias("published_at"),
        *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in figures)).where("n > 0")
    return totals.select("measure_name", "date", "published_at", F.col("num").alias("numerator_items"),
                         F.col("den").alias("denominator_items"), percent_share("num", "den").alias("measure"))
