"""Items and spend set against the patients a practice has on its list."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpeer.functions.arithmetic import exact_ratio
from rxpeer.functions.dates import month_after, month_date, valid_month
from rxpeer.functions.predicates import hierarchy_is, starts_with_any
from rxpeer.operators.revisions import PRACTICE_MONTH, latest_revision
from rxpeer.spec import DESOGESTREL, STATIN

SECTION = ("bnf_chapter", "bnf_section")
RATES = ("items_per_1000", "spend_per_1000")


def _sum(c: str, where: Column | None = None) -> Column:
    # Missing amounts count as 0, and so does a group without rows.
    value = F.col(c) if where is None else F.when(where, F.col(c))
    return F.coalesce(F.sum(value), F.lit(0))


def _with_rates(df: DataFrame) -> DataFrame:
    patients = F.when(F.col("patients") > 0, F.col("patients"))
    return df.withColumns({
        "items_per_1000": exact_ratio("items", patients, factor=1000),
        "spend_per_1000": exact_ratio("spend", patients, 2, 0, factor=1000)})


def listed_practice_months(list_sizes: DataFrame, practices_df: DataFrame) -> DataFrame:
    """List sizes of registered practices in valid months, with `date` and the practice's LCG."""
    reg = practices_df.select(F.col("PracNo").alias("practice"), "LCG")
    return list_sizes.filter(valid_month()).withColumn("date", month_date()).join(reg, "practice")


def region_section_rates(facts: DataFrame, practices_df: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Items and spend per 1,000 patients of each (LCG, date, BNF chapter and section).

    The denominator is every patient listed in the region that month, whether or
    not their practice prescribed anything of the section. Facts are summed per
    practice-month and section before they meet the list sizes.
    """
    listed = listed_practice_months(list_sizes.filter("patients > 0"), practices_df)
    patients = listed.groupBy("LCG", "date").agg(F.sum("patients").alias("patients"))
    columns = (*PRACTICE_MONTH, *SECTION, "total_items", "actual_cost")
    sums = latest_revision(facts.filter(valid_month()), columns).groupBy(*PRACTICE_MONTH, *SECTION).agg(
        _sum("total_items").alias("items"), _sum("actual_cost").alias("spend"))
    members = listed.select(*PRACTICE_MONTH, "LCG", "date").distinct()
    per = sums.join(members, list(PRACTICE_MONTH)).groupBy("LCG", "date", *SECTION).agg(
        F.sum("items").alias("items"), F.sum("spend").cast("decimal(28,2)").alias("spend"))
    region = patients.select(F.col("LCG").alias("_LCG"), F.col("date").alias("_date"), "patients")
    joined = per.join(region, F.col("LCG").eqNullSafe(F.col("_LCG")) & (F.col("date") == F.col("_date")))
    return _with_rates(joined).select("LCG", "date", *SECTION, "patients", "items", "spend", *RATES)


def drug_groups() -> dict[str, Column]:
    """Condition of each drug group reported per practice."""
    return {
        "all": F.lit(True),
        "desogestrel": hierarchy_is(DESOGESTREL.hierarchy) & starts_with_any(
            "bnf_code", DESOGESTREL.denominator_prefixes),
        "statin": hierarchy_is(STATIN.hierarchy) & F.col("vmp_nm").contains(STATIN.name_contains),
    }


def practice_rates(facts: DataFrame, practices_df: DataFrame, list_sizes: DataFrame,
                   after: datetime.date = DESOGESTREL.extract_after) -> DataFrame:
    """Items and spend per 1,000 patients of every listed practice-month and drug group.

    One aggregate of the facts serves all drug groups. A listed practice-month
    without prescribing has zero items; rates are null without patients.
    """
    groups = drug_groups()
    columns = (*PRACTICE_MONTH, "bnf_code", "vmp_nm", "bnf_chapter", "bnf_section", "bnf_paragraph",
               "bnf_subparagraph", "total_items", "actual_cost")
    sums = latest_revision(facts.filter(month_after(after)), columns).groupBy(*PRACTICE_MONTH).agg(*(
        F.struct(F.lit(name).alias("drug_group"), _sum("total_items", cond).alias("items"),
                 _sum("actual_cost", cond).cast("decimal(28,2)").alias("spend")).alias(name)
        for name, cond in groups.items()))
    listed = listed_practice_months(list_sizes.filter(month_after(after)), practices_df)
    rows = listed.join(sums, list(PRACTICE_MONTH), "left").withColumn("g", F.explode(F.array(*(
        F.struct(F.lit(name).alias("drug_group"), F.coalesce(f"{name}.items", F.lit(0)).alias("items"),
                 F.coalesce(f"{name}.spend", F.lit(0)).cast("decimal(28,2)").alias("spend"))
        for name in groups))))
    return _with_rates(rows.select("practice", "date", "g.drug_group", "LCG", "patients", "g.items", "g.spend"))


def region_rates(rates: DataFrame) -> DataFrame:
    """Practice rates rolled up per (LCG, date, drug_group) as ratios of sums over listed patients."""
    sums = rates.filter("patients > 0").groupBy("LCG", "date", "drug_group").agg(
        F.sum("patients").alias("patients"), F.sum("items").alias("items"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"))
    return _with_rates(sums)
