"""Money a practice would save by prescribing the generic, and the product mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpeer.functions.arithmetic import exact_ratio, percent_share
from rxpeer.functions.predicates import starts_with_any
from rxpeer.operators.extract import dated
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.operators.library import brand_codes, brand_prefixes
from rxpeer.workspace import reused


def potential_savings(extract_df: DataFrame, brand_prefix: str, generic_prefix: str) -> DataFrame:
    """Per practice-month with brand rows: brand spend less its cost at the month's generic unit price.

    generic_price is the month's total generic cost over total generic
    quantity across all practices. Both sides come from one checkpointed table of
    practice-month sums, so the facts are read once.
    """
    rows = extract_df.filter(F.col("total_quantity").isNotNull() & F.col("actual_cost").isNotNull())
    brand = starts_with_any("bnf_code", [brand_prefix])
    generic = starts_with_any("bnf_code", [generic_prefix])
    per_pm = reused(rows.groupBy("practice", "date").agg(
        F.count_if(brand).alias("brand_rows"),
        F.sum(F.when(brand, F.col("total_quantity"))).alias("brand_quantity"),
        F.sum(F.when(brand, F.col("actual_cost"))).alias("brand_cost"),
        F.sum(F.when(generic, F.col("total_quantity"))).alias("g_qty"),
        F.sum(F.when(generic, F.col("actual_cost"))).alias("g_cost")))
    per_month = per_pm.groupBy("date").agg(
        F.sum("g_qty").alias("g_qty"), F.sum("g_cost").alias("g_cost"))
    price = per_month.select("date", exact_ratio("g_cost", "g_qty", 2, 3).alias("generic_price"))
    out = per_pm.filter(F.col("brand_rows") > 0).join(price, "date", "left")
    saving = (F.col("brand_cost").cast("double")
              - F.col("brand_quantity").cast("double") * F.col("generic_price"))
    return out.select(
        "practice", "date", "brand_quantity", "brand_cost", "generic_price",
        F.bround(saving, 2).alias("saving"))


def region_savings(savings: DataFrame, practices_df: DataFrame,
                   spend: str = "brand_cost") -> DataFrame:
    """Savings of registered practices summed per (LCG, date), with the spend they come from."""
    reg = practices_df.select("PracNo", "LCG")
    joined = savings.join(reg, savings["practice"] == reg["PracNo"], "inner")
    return joined.groupBy("LCG", "date").agg(
        F.count(F.lit(1)).alias("practices"),
        F.sum(spend).cast("decimal(28,2)").alias(spend),
        F.sum("saving").alias("saving"))


def presentation_mix(extract_df: DataFrame, prefix: str) -> DataFrame:
    """Each presentation's share of the month's items among codes under the prefix."""
    rows = extract_df.filter(starts_with_any("bnf_code", [prefix]))
    per_code = rows.groupBy("date", "bnf_code").agg(F.sum("total_items").alias("items"))
    per_month = per_code.groupBy("date").agg(F.sum("items").alias("month_items"))
    out = per_code.join(per_month, "date")
    return out.select("date", "bnf_code", "items", "month_items",
                      percent_share("items", "month_items").alias("share"))


def generic_equivalent(code: str = "bnf_code") -> Column:
    """The generic presentation of a 15-character BNF code: chemical, 'AA', then its strength twice.

    Characters 14-15 of a code name the strength and form of its generic
    equivalent, so a generic maps to itself; a code of another length has none.
    """
    c = F.col(code)
    strength = F.substring(c, 14, 2)
    return F.when(F.length(c) == 15, F.concat(F.substring(c, 1, 9), F.lit("AA"), strength, strength))


def generic_equivalent_savings(extract_df: DataFrame, high_cost_prefixes) -> DataFrame:
    """Per practice-month with high-cost rows: their spend less its cost at generic-equivalent prices.

    Each high-cost presentation is priced at the month's unit price of its
    generic equivalent (total cost over total quantity across all practices).
    Only rows with a code, quantity and cost count. The cost at generic price
    is computed in decimals (quantity × generic cost / generic quantity, to 6
    places) so that sums are exact and only the final 2-place rounding, half
    to even, rounds. Spend on presentations whose equivalent has no price that
    month (no rows or zero quantity) is unpriced_spend and is left out of the
    saving. Both branches read one checkpointed (practice, date, code) table.
    """
    rows = extract_df.filter(F.col("bnf_code").isNotNull() & F.col("total_quantity").isNotNull()
                             & F.col("actual_cost").isNotNull())
    per_code = reused(rows.groupBy("practice", "date", "bnf_code").agg(
        F.sum("total_quantity").alias("quantity"), F.sum("actual_cost").alias("cost")))
    prices = (per_code.groupBy("date", "bnf_code")
              .agg(F.sum("quantity").alias("g_qty"), F.sum("cost").alias("g_cost"))
              .filter(F.col("g_qty") != 0)
              .withColumnRenamed("bnf_code", "equivalent"))
    high = (per_code.filter(starts_with_any("bnf_code", high_cost_prefixes))
            .withColumn("equivalent", generic_equivalent()))
    priced = high.join(prices, ["date", "equivalent"], "left")
    has_price = F.col("g_qty").isNotNull()
    at_generic = F.try_divide(F.col("quantity") * F.col("g_cost"), F.col("g_qty"))
    out = priced.groupBy("practice", "date").agg(
        F.sum("quantity").alias("high_cost_quantity"),
        F.sum("cost").alias("high_cost_spend"),
        F.sum(F.when(has_price, F.col("cost")).otherwise(F.lit(0))).alias("priced_spend"),
        F.sum(F.when(has_price, at_generic).otherwise(F.lit(0))).alias("at_generic"),
        F.sum(F.when(~has_price, F.col("cost")).otherwise(F.lit(0))).alias("unpriced_spend"))
    return out.select(
        "practice", "date", "high_cost_quantity", "high_cost_spend",
        F.bround(F.col("at_generic"), 2).cast("double").alias("generic_equivalent_cost"),
        F.col("unpriced_spend").cast("decimal(28,2)").alias("unpriced_spend"),
        F.bround(F.col("priced_spend") - F.col("at_generic"), 2).cast("double").alias("saving"))


def library_savings(facts: DataFrame, measure_prefixes: DataFrame) -> DataFrame:
    """Per (measure_name, practice, date) with branded rows: their cost less that of the generics.

    A code's generics share its chemical (characters 1-9) and its strength and
    form (14-15) and have 'AA' as product; their price is the month's cost over
    quantity across all practices. Only chemicals with a listed brand matter. Their
    facts are summed once per month and code, and per practice for brands alone;
    brands and prices both come from that checkpointed table. Amounts
    at generic price are unrounded and null if nothing could be priced.
    """
    needed = ("bnf_code", "total_quantity", "actual_cost")
    listed = bounded_broadcast(
        brand_prefixes(measure_prefixes).select(F.substring("prefix", 1, 9).alias("chemical")).distinct())
    rows = dated(facts).dropna(subset=list(needed)).withColumn("chemical", F.substring("bnf_code", 1, 9)).join(
        listed, "chemical", "left_semi")
    # A listed brand has a 'B' where its generics have an 'A', so the two never share a row.
    practice = F.when(F.substring("bnf_code", 10, 1) == "B", F.col("practice"))
    per_code = reused(rows.groupBy(practice.alias("practice"), "date", "bnf_code").agg(
        F.sum("total_quantity").alias("quantity"), F.sum("actual_cost").alias("cost")))
    family = {"chemical": F.substring("bnf_code", 1, 9), "strength": F.substring("bnf_code", 14, 2)}
    prices = (per_code.filter(F.substring("bnf_code", 10, 2) == "AA").withColumns(family)
              .groupBy("date", *family).agg(F.sum("cost").alias("g_cost"), F.sum("quantity").alias("g_quantity"))
              .filter("g_quantity <> 0"))
    # One row per month and strength of those chemicals; the brands' rows stay where they are.
    prices = bounded_broadcast(reused(prices))
    brands = bounded_broadcast(reused(brand_codes(per_code, measure_prefixes)))
    priced = per_code.join(brands, "bnf_code").withColumns(family).join(prices, ["date", *family], "left")
    out = priced.groupBy("measure_name", "practice", "date").agg(
        F.sum("cost").cast("decimal(28,2)").alias("brand_cost"),
        F.coalesce(F.sum(F.when(F.col("g_cost").isNull(), F.col("cost"))), F.lit(0)).cast(
            "decimal(28,2)").alias("unpriced_cost"),
        F.sum(exact_ratio(F.col("quantity") * F.col("g_cost"), "g_quantity", 5, 3)).alias("generic_cost"))
    return out.withColumn("saving", (F.col("brand_cost") - F.col("unpriced_cost")).cast("double")
                          - F.col("generic_cost"))
