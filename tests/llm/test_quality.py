"""Quality measures against brute force, and the guarantee of the learned cut-offs."""

from __future__ import annotations

import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from rxpeer.llm.quality import binomial_tail, quality_verdicts
from tests.llm.texts import prose


def counts(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_brute_force(documents, texts, spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_verdicts(documents, labels).collect()}
    for i, text in texts:
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # one label certifies no cut-off
    assert quality_verdicts(documents.limit(0), labels).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 40), (40, 40), (7, 900)]
    frame = spark.createDataFrame(cases, "k long, n long").withColumn(
        "p", binomial_tail(F.col("k"), F.col("n"), 0.013))
    for k, n, p in frame.collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.013 ** i * 0.987 ** (n - i) for i in range(k + 1)))


def test_junk_goes_and_good_documents_stay(spark):
    # Made-up documents: prose, and junk whose words all end in symbols.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(6000):
        text, junk = prose(rng, 55), i % 20 == 0
        rows.append((i, " ".join(w + "$$#" for w in text.split()) if junk else text, "en" if i % 3 else None))
        if i % 2 == 0:
            labels.append((i, int(not junk)))
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                spark.createDataFrame(labels, "doc_id long, quality int"),
                                false_rejection=0.1)
    kept = {r.doc_id for r in verdicts.where("kept or base_failed").collect()}
    assert all(i % 20 for i in kept)
    for stratum in (0, 1):
        good = [i for i in range(6000) if i % 20 and (i % 3 > 0) == stratum]
        assert sum(i not in kept for i in good) <= 0.1 * len(good)


def test_a_few_hundred_labels_suffice_for_each_stratum(spark):
    # Made-up documents: prose, of which some repeats a line, and junk with a symbol after every word.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1200):
        text = prose(rng, 60)
        if i % 10 == 0:
            text = " ".join(w + "#" for w in text.split())
        elif i % 10 == 1:
            text = "\n".join([text.replace("\n", " "), "one more line", "one more line"])
        rows.append((i, text, "abcd"[i // 300]))
        labels.append((i, int(i % 10 > 0)))
    kept = {r.doc_id for r in quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int")).where("kept or base_failed").collect()}
    assert kept == {i for i in range(1200) if i % 10}
