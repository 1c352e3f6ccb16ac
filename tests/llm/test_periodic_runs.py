"""Runs of repeated words, against brute force."""

from __future__ import annotations

import random

import pytest

from rxpeer.llm.periodic_runs import without_periodic_runs


def runs_by_period(words, least, times):
    """Brute force: {(start, length): smallest period} of the runs of one text."""
    found = {}
    for q in range(1, len(words) // times + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + q >= max(least, times * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return found


def repetitive(rng: random.Random) -> str:
    letters = "abcdé"[:rng.randint(1, 5)]
    words = [rng.choice(letters) for _ in range(rng.choice((0, 1, 7, 40, 150)))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 7))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * 15)[:rng.randint(1, 90)]
    return rng.choice((" ", "\n", " \t")).join(words)


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2)])
def test_runs_match_brute_force(spark, documents, texts, least, times):
    rng = random.Random(least)
    made = [(10_000 + i, repetitive(rng)) for i in range(300)] + [(20_000, "buy now " * 30_000)]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(made, "doc_id bigint, text string"))
    got = {r.doc_id: r for r in without_periodic_runs(docs, least, times).collect()}
    assert got[20_000].runs == [(0, 60_000, 2)] and got[20_000].text == "buy now"
    for i, text in [*texts, *made[:-1]]:
        words = (text or "").encode().split()
        if len(words) > 3000:  # too long for brute force
            continue
        expected = runs_by_period(words, least, times)
        assert {(r.start, r.length): r.period for r in got[i].runs} == expected, i
        assert list(got[i].runs) == sorted(got[i].runs, key=lambda r: (r.start, r.period))
        gone = {k for (start, length), q in expected.items() for k in range(start + q, start + length)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (
            len(words), len(gone), b" ".join(kept).decode())


def test_odd_tables(spark, no_documents):
    assert without_periodic_runs(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "a " * 9), (1, "a " * 9), (None, "a")], "doc_id int, text string")
    assert [(r.doc_id, r.text) for r in without_periodic_runs(rows).collect()] == [(1, "a")] * 2
