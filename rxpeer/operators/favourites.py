"""The drugs a practice favours more than its peers do, over all prescribing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def favoured_drugs(facts: DataFrame, top: int = 5) -> DataFrame:
    """The `top` chemicals of each practice and year whose share of their section stands out most.

    A section's peers in a year are the practices with items in it. score is how many standard
    deviations the practice's share of a chemical lies above the mean share of all peers, those without the
    chemical included. Facts are rows of the practices to compare, each with a valid month.
    """
    rows = facts.where("year is not null and month between 1 and 12 and bnf_code is not null and total_items is not null")
    chemicals = rows.groupBy("practice", "year", F.expr("left(bnf_code, 9)").alias("chemical")).agg(
        F.sum("total_items").alias("items"))
    section = F.expr("left(chemical, 4)").alias("section")
    # From here on, rows are practices x chemicals x years.
    totals = chemicals.groupBy("practice", "year", section).agg(F.sum("items").alias("all_items")).where("all_items > 0")
    peers = totals.groupBy("year", "section").agg(F.count(F.lit(1)).alias("peers"))
    shares = (chemicals.select("*", section).join(totals, ["practice", "year", "section"])
              .withColumn("share", F.col("items") / F.col("all_items")))
    spread = shares.groupBy("year", "section", "chemical").agg(
        F.count(F.lit(1)).alias("n"), F.avg("share").alias("own_mean"), F.var_pop("share").alias("own_var"),
        F.min("share").alias("low"), F.max("share").alias("high")).join(peers, ["year", "section"])
    # Peers without the chemical have share 0: they lower the mean and add to the variance.
    having = F.col("n") / F.col("peers")
    spread = spread.where("high > low or (n < peers and high > 0)").select(
        "year", "chemical", (F.col("own_mean") * having).alias("peer_share"),
        F.sqrt(having * F.col("own_var") + having * (1 - having) * F.col("own_mean") ** 2).alias("deviation"))
    scored = shares.join(spread, ["year", "chemical"]).withColumn(
        "score", F.bround((F.col("share") - F.col("peer_share")) / F.col("deviation"), 3)).where("score > 0")
    order = Window.partitionBy("practice", "year").orderBy(F.desc("score"), "chemical")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "practice", "year", "rank", "chemical", "items", "share", "peer_share", "score")
