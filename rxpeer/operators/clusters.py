"""Grouping practices by how their two measures move over time.

Each practice is summarised by the level (mean) and the trend (least-squares
slope per month) of its desogestrel brand share and its high-cost statin
share. Missing summaries (a practice with too little history of one measure)
take that feature's mean over all practices, the features are standardised,
and MLlib's distributed k-means assigns each practice a cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("first_level", "first_slope", "second_level", "second_slope")


def _summary(registered: DataFrame, prefix: str) -> DataFrame:
    rows = registered.filter(F.col("measure").isNotNull())
    x = (F.year("date") * 12 + F.month("date")).cast("double")
    return rows.groupBy("practice").agg(
        F.count(F.lit(1)).alias(f"{prefix}_months"),
        F.avg("measure").alias(f"{prefix}_level"),
        F.regr_slope(F.col("measure"), x).alias(f"{prefix}_slope"))


def similarity_clusters(first: DataFrame, second: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """One row per practice with a measure: its cluster and the four summary features."""
    feats = _summary(first, "first").join(_summary(second, "second"), "practice", "full_outer")
    means = feats.select(*[F.avg(c).alias(c) for c in FEATURES])
    filled = feats.select(
        "practice",
        (F.coalesce(F.col("first_months"), F.lit(0))
         + F.coalesce(F.col("second_months"), F.lit(0))).alias("months"),
        *[F.coalesce(F.col(c), means.select(F.coalesce(F.col(c), F.lit(0.0))).scalar(),
                     F.lit(0.0)).alias(c) for c in FEATURES])
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(filled)
    # k-means makes several passes over its input; checkpointing the small
    # per-practice feature table keeps those passes from re-reading the facts.
    assembled = assembled.checkpoint(eager=True)
    scaled = (StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
              .fit(assembled).transform(assembled))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("practice", F.col("cluster").cast("int").alias("cluster"), "months",
                      *[F.bround(F.col(c), 4).alias(c) for c in FEATURES])
