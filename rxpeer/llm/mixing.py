"""Mixing sources to target weights by fitting word budgets exactly.

Each source gets a budget of words. Whole copies of the source cover what they
can; the rest is filled from the source's documents, counted by exact length:
every length gives its proportional share, and a bounded-knapsack dynamic
programme over the lengths left closes the remaining gap, usually to the word.
Which documents of a length are taken is decided by a seeded hash of their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.llm.ranks import ranked
from rxpeer.llm.tokens import text_slices, word_ranges
from rxpeer.workspace import reused

SLICE_BYTES = 1 << 21


def sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """doc_id, source and size, the number of words of the text (0 for a null text)."""

    def count(parts):
        for part in parts:
            sizes = [np.diff(word_ranges(data, bounds)[2])
                     for _, bounds, data in text_slices(part["text"], SLICE_BYTES)]
            size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            yield pa.record_batch({"doc_id": part["doc_id"], "source": part["source"],
                                   "size": pa.array(size, pa.int64())})

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source")).mapInArrow(
        count, "doc_id bigint, source string, size bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Adds part (number from 0 in code point order, null last) and target to (source, source_size).

    The weights repeat along the order and share out `share` times all sizes.
    A source gets at most `most` times its size; what it cannot take goes to
    the others by weight until none is above its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*map(F.lit, map(float, weights)))
    parts = reused(sources.withColumn("part", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(listed, (F.col("part") % len(weights) + 1).cast("int"))))
    limit, level, full = F.col("source_size") * float(most), 0.0, -1
    budget = share * (parts.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        capped = F.col("weight") * level >= limit
        count, taken, weight = parts.agg(
            F.count_if(capped), F.sum(F.when(capped, limit).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if count == full or not weight:
            break
        full, level = count, (budget - taken) / weight
    target = F.least(limit, F.col("weight") * level) if weight else limit
    return parts.select("source", "source_size", "part", target.alias("target"))


def fitted_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to the budget.

    Never takes more than there are, nor more words than the budget. lengths
    are distinct and positive.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = counts * budget // total if total < 2 ** 31 else np.array(
        [int(c) * budget // total for c in counts], np.int64)
    rest = budget - int((take * lengths).sum())
    longest = int(lengths.max())
    for i in np.argsort(-lengths):  # leaves at most about one longest document to fit
        more = min(int(counts[i] - take[i]), max(0, rest - longest) // int(lengths[i]))
        take[i] += more
        rest -= more * int(lengths[i])
    # Bounded knapsack: a length's spare documents enter as bundles of 1, 2, 4, ...
    by, reached = np.full(rest + 1, -1, np.int64), np.zeros(rest + 1, bool)
    reached[0], bundles = True, []
    for i in np.argsort(lengths):
        spare, size = min(int(counts[i] - take[i]), rest // int(lengths[i])), 1
        while spare > 0 and not reached[rest]:
            size = min(size, spare)
            weight = size * int(lengths[i])
            if weight <= rest:
                new = reached[:-weight] & ~reached[weight:]
                by[weight:][new] = len(bundles)
                reached[weight:] |= new
                bundles.append((i, size, weight))
            spare, size = spare - size, size * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, size, weight = bundles[by[at]]
        take[i] += size
        at -= weight
    return take


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
          most: int = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """One row per document with how many copies of it the mix takes.

    Columns: doc_id, source, size (words), source_size, target (words wanted
    of the source), copies (0 to `most`) and taken (copies * size). Null texts
    have size 0 and documents of size 0 are taken once, as they cost nothing.
    A null source is a source of its own. Repeated rows count as documents of
    their own. The same input and seed give the same mix.
    """
    sizes = reused(sized(docs, id_col, text_col, source_col))
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target", "part")
    histogram = placed.where("size > 0").groupBy("part", "size").agg(
        F.count("*").alias("count"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        # One row per distinct length of one source.
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(most, math.floor(target / size + 1e-9))
        rest = max(0, math.floor(target - whole * size + 0.5)) if whole < most else 0
        extra = fitted_counts(rows["size"].to_numpy(), rows["count"].to_numpy(), rest)
        return pd.DataFrame({"part": rows["part"], "size": rows["size"], "whole": whole, "extra": extra})

    plan = histogram.groupBy("part").applyInPandas(fit, "part int, size bigint, whole int, extra bigint")
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.col("whole") + F.when(F.col("rank") < F.col("extra"), 1).otherwise(0))
    return (ranked(placed, ["part", "size"], seed, ["doc_id"]).join(plan, ["part", "size"], "left")
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
