"""Backoff scores against a direct recursive evaluation, and the model's normalisation."""

from __future__ import annotations

from collections import Counter
from math import log10

import pytest

from rxpeer.llm.backoff import RARE, TAIL, discounts, text_scores


class Model:
    """The same model from plain counts."""

    def __init__(self, texts):
        self.single, self.pairs = Counter(), Counter()
        for words in texts:
            for before, word in zip([None, *words], [*words, None]):
                self.single[word] += 1
                self.pairs[before, word] += 1
        self.space = sum(self.single.values()) + len(self.single) + 1
        often = Counter(self.pairs.values())
        self.lost = discounts([often[r] for r in range(1, RARE + 2)])

    def alone(self, word):
        return (self.single[word] + 1) / self.space

    def after(self, before, word):
        if not self.single[before]:
            return self.alone(word)
        count = self.pairs[before, word]
        if count:
            return (count - self.lost[min(count, RARE + 1) - 1]) / self.single[before]
        seen = [w for b, w in self.pairs if b == before]
        kept = sum(self.after(before, w) for w in seen)
        return (1 - kept) / (1 - sum(map(self.alone, seen))) * self.alone(word)


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()


def test_scores_match_the_recursion(documents, texts):
    words = {i: folded(t)[:] for i, t in texts}
    model = Model([w for i, w in words.items() if i % 3])
    memo = {}

    def chance(before, word):
        if (before, word) not in memo:
            memo[before, word] = log10(model.after(before, word))
        return memo[before, word]

    got = {r.doc_id: r for r in text_scores(documents, "pmod(doc_id, 3) > 0").collect()}
    assert set(got) == set(words)
    for i, w in words.items():
        r, tokens = got[i], [*w, None]
        assert (r.trained, r.n_tokens, r.n_known) == (
            i % 3 > 0, len(tokens), sum(model.single[t] > 0 for t in tokens))
        assert r.train_tokens == sum(model.single.values())
        assert r.base_score == pytest.approx(sum(log10(model.alone(t)) for t in tokens))
        assert r.score == pytest.approx(sum(map(chance, [None, *w], tokens)))


def test_probabilities_after_each_word_sum_to_one(texts):
    model = Model([folded(t) for i, t in texts if i % 3])
    for before in [None, *list(model.single)[:20]]:
        total = sum(model.after(before, w) for w in model.single) + model.after(before, "never seen")
        assert total == pytest.approx(1)


def test_discounts_stay_valid():
    for pairs in ([0] * 6, [10, 0, 0, 0, 0, 0], [900, 300, 150, 90, 60, 40], [5, 50, 1, 1, 1, 9]):
        lost = discounts(pairs)
        assert all(0 < x < r for r, x in zip(range(1, RARE + 1), lost)) and lost[RARE] == TAIL


def test_odd_inputs(spark, no_documents):
    assert text_scores(no_documents, "true").count() == 0
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a b a b"), (None, "a")], "doc_id int, text string")
    for condition in ("true", "false", "null"):
        got = {r.doc_id: r for r in text_scores(rows, condition).collect()}
        assert {i: r.n_tokens for i, r in got.items()} == {1: 1, 2: 1, 3: 5}
        assert all(r.score <= 0 for r in got.values())
