"""Near-duplicate groups and connected components, against brute force."""

from __future__ import annotations

import random

import numpy as np

from rxpeer.llm import near_duplicates
from rxpeer.llm.components import connected_components
from rxpeer.llm.near_duplicates import near_duplicate_groups
from tests.llm.texts import prose


def shingles(text, width=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(rows, percent=75):
    sets = {i: shingles(t) for i, t in rows}
    full = [i for i in sets if sets[i]]
    links = [(a, b) for a in full for b in full if a < b
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, smallest_reachable(sets, links)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)]
    links += [(200 + i, 200 + (i * 7 + 3) % 31) for i in range(31)] + [(5, 5), (7, 8)]
    rng.shuffle(links)
    frame = spark.createDataFrame([rng.sample(x, 2) for x in links] + [(None, 3)], "a long, b long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(frame.limit(0)).count() == 0


def test_groups_match_brute_force(spark, documents, texts):
    sets, component = expected(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(component)


def test_a_large_group_is_compared_block_by_block(spark, monkeypatch):
    # Copies of one text with up to a fifth of the words changed: links of every strength.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    rng = random.Random(5)
    words, rows = prose(rng, 120).split(), []
    for i in range(150):
        own = list(words)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = f"new{rng.random()}"
        rows.append((i + 10, " ".join(own).upper() if i % 3 else " ".join(own)))
    sets, component = expected(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame).collect()}
    assert got == component


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for common in (50, 400, 800):
        base = rng.integers(0, 2 ** 63, 2000 - common, dtype=np.uint64)
        a, b = base[:1000], base[1000 - common:2000 - common]
        both = near_duplicates.sketches(np.concatenate((a, b)), np.array([0, 1000, 2000]))
        near = near_duplicates.estimated_similarity(
            np.array([(both[0] > both[1]).sum()]), np.array([(both[0] < both[1]).sum()]),
            np.array([1000]), np.array([1000]))
        errors.append(abs(near[0] - common / (2000 - common)))
    assert max(errors) < 0.16


def test_odd_inputs(spark, no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A B C"), (3, None), (None, "a")],
                                 "doc_id int, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect())
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
