"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from rxpeer.llm.vectors import nearest_neighbours


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float64)
    out = {}
    for i, v in queries:
        score = (x * np.array(v, np.float64)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_all_lists_give_the_exact_answer_and_few_lists_nearly(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 24))
    x = (centres[rng.integers(0, 12, 3000)] + 0.6 * rng.standard_normal((3000, 24))) * rng.uniform(
        0.5, 2, (3000, 1))
    x[100:900] = x[100]  # one vector many times over
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    queries = frame.where("vec_id % 20 = 0")
    exact = brute(rows, rows[::20], 20)
    for probes, least in ((16, 0.99), (8, 0.9)):
        got = found(nearest_neighbours(frame, queries, lists=16, probes=probes))
        assert set(got) == set(exact)
        hits = sum(len({v for v, _ in got[i]} & {v for v, _ in exact[i]}) for i in exact)
        assert hits >= least * sum(map(len, exact.values()))
        for i in got:
            assert got[i] == sorted(got[i], key=lambda r: (-r[1], r[0]))


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (20, None), (1, [0.0, 0.0]), (2, [None, 1.0]), (3, [nan, 1.0]),
            (4, [inf, 1.0]), (5, [2.0, 1.0]), (6, [2.0, -1.0]), (None, [9.0, 9.0]), (7, [1.0]), (8, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(nearest_neighbours(frame, frame.where("vec_id % 20 = 0"))) == {0: [(5, 2.0), (6, 2.0)]}
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
