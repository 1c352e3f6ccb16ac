"""Grouping near-duplicate documents by SetSketch registers and exact verification.

1. Each document becomes its set of word shingles, and each distinct set a
   SetSketch: registers that hold the exponentially spaced, truncated minimum of
   one exponential variate per shingle. Registers of two sets agree with a
   probability close to the sets' similarity, and the registers of a union are
   the larger ones of its parts.
2. Bands of registers bring similar sets into common buckets. Sets connected by
   shared buckets form clusters that hold every link (up to the bands' miss rate).
3. Within a cluster, the joint likelihood of two sketches estimates the
   similarity, and pairs that may reach the threshold are compared shingle by
   shingle. Pairs that are connected already are skipped, so a group of n copies
   yields n links and not n*n. Large clusters are compared block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.components import connected_components
from rxpeer.llm.repeats import bucket_count
from rxpeer.llm.tokens import (
    BASE, FOLDED, gram, mix, owners, prefix_sums, text_slices, word_hashes,
)
from rxpeer.workspace import reused

SLICE_BYTES = 1 << 20
#: 32 bands of 4 registers: sets of similarity 0.75 miss each other in all bands
#: with a probability of (1 - 0.75**4)**32 = 5e-6.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Ratio of neighbouring register values, scale of the variates, largest value.
SPACING, RATE, TOP = 1.001, 20.0, 65535
#: Sets of a cluster are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 20
#: An estimate may fall short of the threshold by this much (4 standard errors).
MARGIN = 0.16

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, first): each row's distinct shingle hashes in order, and where rows begin.

    A-Z count as a-z. A text with fewer words than `width` has its whole word
    sequence as its only shingle.
    """
    words, first = word_hashes(data, bounds, FOLDED)
    sums = prefix_sums(words)
    count = np.diff(first)
    length = np.minimum(count, width)
    kept = np.where(count > 0, count - length + 1, 0)
    begin = np.concatenate(([0], np.cumsum(kept)))
    row = owners(begin)
    at = first[row] + np.arange(len(row)) - begin[row]
    shingles = gram(sums, at, at + length[row])
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[begin]


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of REGISTERS register values for each non-empty set."""
    begin = first[:-1][np.diff(first) > 0]
    low = np.empty((len(begin), REGISTERS), np.uint64)
    if len(begin):
        for i, factor in enumerate(_FACTORS):
            low[:, i] = np.minimum.reduceat(shingles * factor, begin)
    variate = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    values = np.floor(1 - np.log(np.maximum(variate, 1e-300)) / np.log(SPACING))
    return np.clip(values, 0, TOP).astype(np.uint16)


def estimated_similarity(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray,
                         n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of greatest joint likelihood.

    larger and smaller count the registers in which the first set's value lies
    above or below the second's; n_a and n_b are the sets' sizes.
    """
    share = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 41)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def chance(x):
        return -np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING)

    above = np.clip(chance(share - (1 - share) * grid), 1e-9, 1)
    below = np.clip(chance(1 - share - share * grid), 1e-9, 1)
    equal = np.clip(1 - above - below, 1e-9, 1)
    larger, smaller = larger[:, None], smaller[:, None]
    fit = (larger * np.log(above) + smaller * np.log(below)
           + (REGISTERS - larger - smaller) * np.log(equal))
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _links(nodes: np.ndarray, sketch: np.ndarray, sets: np.ndarray, first: np.ndarray,
           left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a cluster that reach the threshold through each other."""
    size, group, found = np.diff(first), np.arange(len(nodes)), []
    seen = np.zeros(0, bool)
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & (group != group[i]) & (100 * np.minimum(size, size[i])
                                                             >= percent * np.maximum(size, size[i])))
        if not len(others):
            continue
        larger = (sketch[i] > sketch[others]).sum(axis=1)
        smaller = (sketch[i] < sketch[others]).sum(axis=1)
        near = estimated_similarity(larger, smaller, np.full(len(others), size[i]), size[others])
        others = others[near >= percent / 100 - MARGIN]
        own = sets[first[i]:first[i + 1]]
        for j in others[np.argsort(-near[near >= percent / 100 - MARGIN], kind="stable")]:
            if group[i] == group[j]:
                continue
            other = sets[first[j]:first[j + 1]]
            at = np.searchsorted(own, other)
            at[at == len(own)] = 0
            common = int((own[at] == other).sum())
            if 100 * common >= percent * (size[i] + size[j] - common):
                group[group == group[j]] = group[i]
                found.append((int(nodes[i]), int(nodes[j])))
    return found


def near_duplicate_groups(docs: DataFrame, percent: int = 75, width: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Two documents are linked if their sets of `width`-word shingles (A-Z as
    a-z) have 100 * |intersection| >= percent * |union|. Columns: doc_id,
    n_shingles (size of the set) and component_id (smallest doc_id reachable
    over links, the document's own included). Null texts and texts without
    words have no shingles and are linked with nothing. Rows without an id
    are left out; other columns are ignored.
    """
    if not 60 <= percent <= 100:
        raise ValueError("the bands are set for thresholds from 60 percent")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id is not null")
    tasks = bucket_count(docs.sparkSession)

    def sketched(parts):
        for part in parts:
            ids = part["doc_id"]
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                shingles, first = shingle_sets(data, bounds, width)
                size = np.diff(first)
                full = size > 0
                marks = np.zeros((2, len(size)), np.int64)
                if full.any():
                    for k in range(2):
                        marks[k, full] = np.add.reduceat(
                            mix(shingles + np.uint64(k)), first[:-1][full]).view(np.int64)
                packed = sketches(shingles, first).view(np.uint64).view(np.int64)
                cells = np.concatenate(([0], np.cumsum(full) * BANDS)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": ids[at:at + len(size)], "n_shingles": pa.array(size.astype(np.int64)),
                    "mark1": pa.array(marks[0]), "mark2": pa.array(marks[1]),
                    "sketch": pa.ListArray.from_arrays(pa.array(cells), pa.array(packed.ravel()))})

    sets = reused(texts.mapInArrow(sketched, "doc_id bigint, n_shingles bigint, mark1 bigint, "
                                             "mark2 bigint, sketch array<bigint>"))
    same = ["n_shingles", "mark1", "mark2"]
    nodes = reused(sets.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.min_by("sketch", "doc_id").alias("sketch")))

    cells = nodes.select("node", F.posexplode("sketch")).select(
        "node", F.xxhash64("pos", "col").alias("bucket"))
    leaders = (cells.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("last"))
               .where("lead <> last").drop("last"))
    clusters = connected_components(cells.join(leaders, "bucket").where("node <> lead")
                                    .select(F.col("node").alias("a"), F.col("lead").alias("b")))

    sized = clusters.join(nodes.select("node", "n_shingles", "sketch"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = (sized.join(blocks, "component")
               .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
               .select(F.col("node").alias("doc_id"), "component", "sketch", "block", "blocks")
               .join(texts, "doc_id").dropDuplicates(["doc_id"])
               # Each pair of blocks is one comparison; a single block meets itself.
               .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
               .withColumn("low", F.least("block", "other"))
               .withColumn("high", F.greatest("block", "other"))
               .withColumn("task", F.when(F.col("blocks") == 1, F.expr(f"pmod(component, {tasks}L)"))
                           .otherwise(F.xxhash64("component", "low", "high")))
               .select("task", "component", "low", "high", "block", "doc_id", "sketch", "text"))

    def compare(table: pa.Table) -> pa.Table:
        found = []
        table = table.sort_by([("component", "ascending"), ("low", "ascending"),
                               ("high", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        names = [table[c].to_numpy() for c in ("component", "low", "high")]
        cut = np.flatnonzero(np.any([x[1:] != x[:-1] for x in names], axis=0)) + 1
        for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(table)]):
            part = table.slice(a, b - a)
            block, low, high = (part[c].to_numpy() for c in ("block", "low", "high"))
            whole = [shingle_sets(d, x, width) for _, x, d in text_slices(part["text"], SLICE_BYTES)]
            size = np.concatenate([np.diff(f) for _, f in whole])
            registers = np.array(part["sketch"].to_pylist(), np.int64).view(np.uint16)
            found += _links(part["doc_id"].to_numpy(), registers, np.concatenate([s for s, _ in whole]),
                            np.concatenate(([0], np.cumsum(size))), block == low, block == high, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()),
                         "b": pa.array([x for _, x in found], pa.int64())})

    links = members.groupBy("task").applyInArrow(compare, "a bigint, b bigint")
    groups = nodes.select(*same, "node").join(connected_components(links), "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
