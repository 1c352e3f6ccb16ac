"""Giving rows without a BNF code the code that their product name carries elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.operators.joins import bounded_broadcast

def missing_codes(facts: DataFrame) -> DataFrame:
    """One row per product name that occurs without a code, with the only code the name carries elsewhere.

    Names are compared without leading and trailing spaces. A name with several codes is never
    guessed: found_code is null, as it is for the missing name. Names are bounded by the catalogue.
    """
    name = F.btrim("bnf_name", F.lit(" ")).alias("name")
    lacking = facts.where("bnf_code is null").groupBy(name).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("total_items"), F.lit(0)).alias("items"),
        F.coalesce(F.sum("actual_cost"), F.lit(0)).cast("decimal(28,2)").alias("cost"))
    codes = facts.where("bnf_code is not null and bnf_name is not null").groupBy(name, "bnf_code").agg(F.lit(1)).groupBy(
        "name").agg(F.count(F.lit(1)).alias("candidates"), F.min("bnf_code").alias("code"))
    return lacking.join(codes, "name", "left").select(
        "name", "rows", "items", "cost", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("code")).alias("found_code"))


def with_found_codes(facts: DataFrame, found: DataFrame) -> DataFrame:
    """All rows of facts; those without a code get their name's found_code, where there is one."""
    names = bounded_broadcast(found.where("found_code is not null").select("name", "found_code"))
    name = F.when(F.col("bnf_code").isNull(), F.btrim("bnf_name", F.lit(" ")))
    return facts.withColumn("name", name).join(names, "name", "left").withColumn(
        "bnf_code", F.coalesce("bnf_code", "found_code")).select(facts.columns)
