"""Mixing to word budgets and packing into sequences: exact accounting and round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from rxpeer.llm.mixing import fitted_counts, mixed
from rxpeer.llm.packing import packed_sequences, shortest_pack_first

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_fitted_counts_reach_the_best_sum():
    rng = random.Random(2)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 40), rng.randrange(1, 6))))
        counts = np.array([rng.randrange(1, 5) for _ in lengths])
        budget = rng.randrange(0, int((lengths * counts).sum()) + 3)
        take = fitted_counts(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all() and (take * lengths).sum() <= budget
    many = fitted_counts(np.arange(1, 300), np.full(299, 50), 777_777)
    assert (many * np.arange(1, 300)).sum() == 777_777


def test_mix_meets_targets(documents, texts):
    rows = mixed(documents).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts)
    words = {i: len((t or "").encode().split()) for i, t in texts}
    assert all(r.size == words[r.doc_id] and r.taken == r.copies * r.size for r in rows)
    assert all(0 <= r.copies <= 2 for r in rows)
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    targets = {s: own[0].target for s, own in sources.items()}
    sizes = {s: sum(r.size for r in own) for s, own in sources.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(words.values()))
    for s, own in sources.items():
        assert own[0].source_size == sizes[s] and targets[s] <= 2 * sizes[s] + 1e-6
        assert abs(sum(r.taken for r in own) - targets[s]) <= max(5, 0.01 * targets[s])
    free = {s: targets[s] / w for s, w in zip(sorted(sources), (3, 1, 2, 3))
            if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert sorted(rows) == sorted(mixed(documents.repartition(5)).collect())


def test_mix_of_null_sources_and_empty_tables(spark, no_documents):
    assert mixed(no_documents).count() == 0
    rows = [(1, "a b c", None), (2, None, None), (3, "a b", "x"), (3, "a b", "x"), (4, "", "y")]
    got = mixed(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert sorted((r.doc_id, r.size, r.source_size) for r in got) == [
        (1, 3, 3), (2, 0, 3), (3, 2, 4), (3, 2, 4), (4, 0, 0)]


def test_packs_hold_every_piece_once():
    rng = random.Random(4)
    counts = {rng.randrange(1, 65): rng.randrange(1, 90) for _ in range(40)}
    places, packs = shortest_pack_first(counts, 64)
    seen, filled = defaultdict(set), defaultdict(list)
    for size, rank, alike, first, offset in places.tolist():
        for i in range(alike):
            assert rank + i not in seen[size]
            seen[size].add(rank + i)
            filled[first + i].append((offset, size))
    assert {s: len(r) for s, r in seen.items()} == counts
    assert sorted(filled) == list(range(packs))
    for pack in filled.values():
        at = 0
        for offset, size in sorted(pack):
            assert offset == at
            at += size
        assert at <= 64


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")
def test_sequences_round_trip(documents, no_documents, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts}
    sequences, found = defaultdict(list), defaultdict(list)
    for r in packed_sequences(documents, PATH, length=512, keep_ids=True).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        assert r.doc_tokens == len(expected[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, ids))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in found.items()} == expected
    assert sorted(sequences) == list(range(len(sequences)))
    for pack in sequences.values():
        ends = np.cumsum([size for _, size in sorted(pack)])
        assert [o for o, _ in sorted(pack)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert packed_sequences(no_documents, PATH).count() == 0
