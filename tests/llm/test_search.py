"""Ranked search, against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from rxpeer.llm.search import BLOCK_QUERIES, ranked_documents
from tests.llm.texts import prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def ranking(docs, queries, k):
    """Brute force: (item_id, rank, doc_id, score) of the k best documents of each query."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in queries.items():
        scores = []
        for i, c in counts:
            score = 0
            for t in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total)))
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_ranking_matches_brute_force(spark, documents, texts):
    rng = random.Random(3)
    queries = {i: prose(rng, rng.choice((1, 3, 12, 90))) for i in range(BLOCK_QUERIES + 60)}
    queries |= {-1: "KARD-lon!lon", -2: "漢字 Ünïcödé", -3: "", -4: "no-such-term", -5: "x"}
    rows = [*queries.items(), (-1, "rux"), (-6, None), (None, "lon")]
    asked = spark.createDataFrame(rows, "item_id int, text string")
    queries[-1] += " rux"
    for k in (3, 200):
        got = [tuple(r) for r in ranked_documents(documents, asked, k).collect()]
        assert len(got) == len(set(got))
        assert set(got) == ranking(texts, queries, k)


def test_repeated_rows_and_empty_tables(spark, no_documents):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (3, None), (None, "a")], "doc_id int, text string")
    asked = spark.createDataFrame([(7, "a")], "item_id int, text string")
    got = ranked_documents(rows, asked).collect()
    assert [(r["rank"], r.doc_id) for r in got] == [(1, 1), (2, 1)] and got[0].score == got[1].score
    assert ranked_documents(no_documents, asked).count() == 0
    assert ranked_documents(rows, asked.limit(0)).count() == 0
    assert ranked_documents(rows.where("text is null"), asked).count() == 0
