"""Approximate nearest neighbours by largest inner product, with adaptive dimension scans.

Vectors get one more dimension that gives all of them the same norm, which turns
the largest inner product into the smallest distance, and are rotated at random.
After the rotation, the distance over the first d dimensions estimates the whole
one. Vectors lie in lists around centroids; a query scans its nearest lists in
blocks of columns and drops a candidate as soon as a hypothesis test on its
partial distance says that it cannot be among the best. What counts as best is
bounded from the start by the query's nearest vectors of a small sample.

Lists are stored and searched in blocks of rows, so a list that holds a third
of all vectors is spread over many rows and tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.llm.tokens import runs

#: The centroids and first bounds come from at most this many vectors; all vectors are indexed.
SAMPLE = 20_000
#: Vectors of one list in one stored block; queries of one list in one request.
BLOCK, REQUEST = 2048, 512
#: Pairs that a task gathers before it keeps only the best of each query.
KEPT_PAIRS = 200_000
#: Columns scanned between tests, and the tests' strictness: a candidate goes if
#: its estimated distance exceeds the bound by more than 1 + STRICT / sqrt(d).
COLUMNS, STRICT = 16, 2.1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that take part.

    Left out are null and zero vectors, those with a null or non-finite
    component, and rows without an id.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("bigint").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(good & some, F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fitted_centroids(sample: np.ndarray, lists: int, seed: int) -> np.ndarray:
    """Centroids of a k-means fit on the sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(8):
        own = _distances(sample, centres).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        at = runs(own[order])
        sums = np.add.reduceat(sample[order], at[:-1], axis=0)
        centres = centres.copy()
        centres[own[order][at[:-1]]] = sums / np.diff(at)[:, None]
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)[None, :]


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int):
    """The k best-scored rows of each query, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    query = query[order]
    at = runs(query)
    place = np.arange(len(query)) - np.repeat(at[:-1], np.diff(at))
    order = order[place < k]
    return order


def scan(queries: np.ndarray, rows: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) numbers of the pairs whose squared distance seems to lie within the query's bound.

    Both are rotated. Pairs are tested after each block of columns; once few
    are left, only these are followed.
    """
    width = rows.shape[1]
    q = r = partial = None
    for at in range(0, width, COLUMNS):
        to = min(width, at + COLUMNS)
        slack = (1 + STRICT / np.sqrt(to)) ** 2 * to / width if to < width else 1 + 1e-9
        if q is None:
            step = np.maximum(_distances(queries[:, at:to], rows[:, at:to]), 0)
            partial = step if partial is None else partial + step
            near = partial <= bound[:, None] * slack + 1e-9
            if to == width or near.mean() < 0.05:
                q, r = np.nonzero(near)
                partial = partial[q, r]
        else:
            gap = queries[q, at:to] - rows[r, at:to]
            partial = partial + (gap * gap).sum(axis=1)
            keep = partial <= bound[q] * slack + 1e-9
            q, r, partial = q[keep], r[keep], partial[keep]
    return q, r


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = 256,
                       probes: int = 160, seed: int = 17, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k vectors of largest inner product found for each query, best first.

    Columns: query_id, rank (from 1), vec_id and score (the inner product of
    the original vectors in double precision). A query never finds the vector
    of its own id. Ties go to the smaller id. Queries and vectors with null, zero
    or non-finite content take no part, nor do vectors whose length differs from
    the most frequent one. With fewer than k other vectors in the probed lists, all
    of them are returned; probes >= lists searches everything.
    """
    base, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    shape = (base.groupBy(F.size("embedding").alias("width"))
             .agg(F.count("*").alias("n"), F.max(F.aggregate(
                 "embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"))
             .orderBy(F.desc("n"), "width").first())
    found = "query_id bigint, vec_id bigint, score double"
    if shape is None:
        return base.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, top = shape["width"], float(shape["norm"])
    base, asked = (x.where(F.size("embedding") == width) for x in (base, asked))
    probes = min(probes, lists)

    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((width + 1, width + 1)))[0]

    def turned(x: np.ndarray, lift: bool) -> np.ndarray:
        more = np.sqrt(np.maximum(top - (x * x).sum(axis=1), 0)) if lift else np.zeros(len(x))
        return np.column_stack((x, more)) @ turn

    sample = base.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(SAMPLE).toArrow()
    known_ids, known = sample["vec_id"].to_numpy(), _matrix(sample["embedding"].combine_chunks())
    centres = fitted_centroids(turned(known, True), lists, seed)

    def sampled(ids: np.ndarray, x: np.ndarray):
        """(query, sample row, score) of each query's k best vectors of the sample."""
        found = []
        for at in range(0, len(x), REQUEST):
            score = x[at:at + REQUEST] @ known.T
            score[ids[at:at + REQUEST, None] == known_ids[None, :]] = -np.inf
            least = np.partition(score, -min(k, len(known)), axis=1)[:, -min(k, len(known))]
            q, r = np.nonzero((score >= least[:, None] - 1e-9) & (score > -np.inf))
            found.append((q + at, r))
        q, r = map(np.concatenate, zip(*found))
        score = (x[q] * known[r]).sum(axis=1)
        best = _best(q, known_ids[r], score, k)
        return q[best], r[best], score[best]

    def first_found(parts):
        for part in parts:
            if len(part):
                ids = part["vec_id"].to_numpy()
                q, r, score = sampled(ids, _matrix(part["embedding"]))
                yield pa.record_batch({"query_id": pa.array(ids[q]), "vec_id": pa.array(known_ids[r]),
                                       "score": pa.array(score)})

    def blocks(query: bool, size: int):
        def packed(parts):
            for part in parts:
                if not len(part):
                    continue
                x, ids = _matrix(part["embedding"]), part["vec_id"].to_numpy()
                away = _distances(turned(x, not query), centres)
                limit = np.full(len(x), np.inf)
                if query:
                    # The k-th best of the sample bounds the squared distance of the k best of all.
                    q, _, score = sampled(ids, x)
                    full = np.bincount(q, minlength=len(x)) == k
                    worst = np.full(len(x), np.inf)
                    np.minimum.at(worst, q, score)
                    limit[full] = np.maximum((x[full] ** 2).sum(axis=1) + top - 2 * worst[full], 0) + 1e-9
                    near = np.argsort(away, axis=1, kind="stable")[:, :probes]
                    of, own = np.repeat(np.arange(len(x)), near.shape[1]), near.ravel()
                else:
                    of, own = np.arange(len(x)), away.argmin(axis=1)
                order = np.argsort(own, kind="stable")
                at = runs(own[order])
                rows = [(int(own[order[a]]), order[c:min(b, c + size)])
                        for a, b in zip(at[:-1], at[1:]) for c in range(a, b, size)]
                yield pa.record_batch({
                    "list": pa.array([n for n, _ in rows], pa.int32()),
                    "ids": pa.array([ids[of[p]].tobytes() for _, p in rows], pa.binary()),
                    "data": pa.array([x[of[p]].tobytes() for _, p in rows], pa.binary()),
                    "limits": pa.array([limit[of[p]].tobytes() for _, p in rows], pa.binary())})
        return packed

    stored = base.mapInArrow(blocks(False, BLOCK), "list int, ids binary, data binary, limits binary").drop("limits")
    wanted = asked.mapInArrow(blocks(True, REQUEST), "list int, query_ids binary, queries binary, limits binary")
    pairs = wanted.join(stored, "list").select("query_ids", "queries", "limits", "ids", "data")

    def pruned(found: list) -> list[np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*found)]
        best = _best(*columns, k)
        return [c[best] for c in columns]

    def search(parts):
        kept, more = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], []
        for part in parts:
            for row in part.to_pylist():
                q_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, x = (np.frombuffer(row[c]).reshape(-1, width) for c in ("queries", "data"))
                a, b = scan(turned(q, False), turned(x, True), np.frombuffer(row["limits"]))
                other = q_ids[a] != ids[b]
                a, b = a[other], b[other]
                # Summed row by row, so that equal vectors get exactly equal scores.
                more.append((q_ids[a], ids[b], (q[a] * x[b]).sum(axis=1)))
                if sum(len(c[0]) for c in more) > KEPT_PAIRS:
                    kept, more = pruned([kept, *more]), []
        kept = pruned([kept, *more])
        yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(pa.array, kept))))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = pairs.mapInArrow(search, found).unionByName(asked.mapInArrow(first_found, found)).groupBy(
        "query_id", "vec_id").agg(F.max("score").alias("score"))
    return (hits.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
