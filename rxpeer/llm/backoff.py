"""Scoring texts by a Katz backoff model of word pairs.

The probability of a word after another is, worked out from the top,

    (count - discount) / count of the earlier word     if the pair was seen in training,
    backoff weight * probability of the word by itself  otherwise.

Good-Turing estimates discount rare pairs, and each word's backoff weight hands
exactly the discounted mass to the words not seen after it, so the probabilities
after any word sum to one. A single word has the add-one probability
(count + 1) / (tokens + distinct words + 1).

Tokens are dealt out by their own word, so one task sees all occurrences of a
word, knows its count and those of the pairs that end in it, and adds up its part
of every text's score. Pair statistics by earlier word and the pairs that were
not seen form a second table, dealt out by earlier word, for the backoff weights.
Both are kept in one checkpointed table, partitioned by these keys. Words that
would fill a task by themselves are counted beforehand (there are at most
FREQUENT for each task); their tokens are spread by the earlier word, and their
unseen followers by text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.tokens import (
    FOLDED, free_memory, mix, owners, pack, runs, text_slices, unpack, word_hashes,
)
from rxpeer.workspace import reused

SLICE_BYTES = 1 << 21
PACK_TOKENS = 1_000_000
#: Tokens whose scores are worked out at a time.
SUM_TOKENS = 1 << 19
#: A word is frequent if it makes up more than one part in FREQUENT of a task's share.
FREQUENT = 4
#: Pairs seen more often count as reliable and lose only TAIL, which keeps some
#: mass for unseen words after every word.
RARE, TAIL = 5, 0.05
#: The token that closes a text and comes before the next one's first word.
END = mix(np.array([0x5EED], np.uint64))[0]

_TOKENS = ("words", "counts", "before", "which", "texts")
_PARTS = ("keys", "a", "b", "c")
_TOKENS_ARROW = pa.schema([("bucket", pa.int64())] + [(c, pa.binary()) for c in _TOKENS])
_PARTS_ARROW = pa.schema([("kind", pa.string()), ("bucket", pa.int64()), ("stats", pa.list_(pa.int64()))]
                         + [(c, pa.binary()) for c in _PARTS])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary",
             pa.list_(pa.int64()): "array<bigint>", pa.float64(): "double", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    # keys are 48-bit word hashes.
    return ((keys >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _places(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _packed_tokens(words, before, texts, frequent: np.ndarray, buckets: int):
    spread = np.where(_places(words, frequent) >= 0, mix(before + words), words)
    bucket = _bucket(spread >> np.uint64(16), buckets)
    order = np.lexsort((before, words, bucket))
    words, before, texts, bucket = words[order], before[order], texts[order], bucket[order]
    at = runs(bucket)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        part = words[a:b]
        edge = runs(part)
        known, which = np.unique(before[a:b], return_inverse=True)
        yield pa.record_batch([pa.array([x], t) for x, t in zip(
            (int(bucket[a]), pack(part[edge[:-1]]), pack(np.diff(edge).astype(np.int32)), pack(known),
             pack(which.astype(np.int32)), pack(texts[a:b])), _TOKENS_ARROW.types)], schema=_TOKENS_ARROW)


def _sums(groups: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, weights=values, minlength=size)


def frequent_words(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, training counts) of the words that make up a large share of all tokens."""
    least = FREQUENT * buckets

    def counted(known):
        def count(parts):
            for part in parts:
                trained = part["trained"].to_numpy(zero_copy_only=False)
                for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                    words, first = word_hashes(data, bounds, FOLDED)
                    words, text = np.insert(words, first[1:], END), owners(first + np.arange(len(first)))
                    if known is None:
                        found, counts = np.unique(words, return_counts=True)
                        found = found[counts * least > len(words)]
                        counts = np.zeros(len(found), np.int64)
                    else:
                        place = _places(words[trained[at + text]], known)
                        found, counts = known, np.bincount(place[place >= 0], minlength=len(known))
                    yield pa.record_batch({"word": pa.array(found.view(np.int64)), "count": pa.array(counts)})
        return (texts.mapInArrow(count, "word bigint, count bigint").groupBy("word")
                .agg(F.sum("count").alias("count")))

    # A word with a large share of the corpus has it in some slice too.
    known = np.array([r["word"] for r in counted(None).collect()], np.int64).view(np.uint64)
    counts = counted(np.sort(known)).orderBy(F.desc("count"), "word").limit(least).collect() if len(known) else []
    words = np.array([r["word"] for r in counts], np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r["count"] for r in counts], np.int64)[order]


def discounts(pairs: list[int]) -> np.ndarray:
    """What a pair's count loses, by count from 1 to RARE and then for all larger ones.

    pairs[i] is the number of different pairs seen i + 1 times. Where these
    numbers give no valid Good-Turing estimate (small corpora), a pair loses 0.5.
    """
    n = np.array(pairs, np.float64)
    lost = np.full(RARE + 1, 0.5)
    lost[RARE] = TAIL
    rest = (RARE + 1) * n[RARE] / n[0] if n[0] else 1.0
    for r in range(1, RARE + 1):
        if n[r - 1] and rest < 1:
            turing = (r + 1) * n[r] / n[r - 1]
            ratio = (turing / r - rest) / (1 - rest)
            if 0 < ratio < 1:
                lost[r - 1] = r * (1 - ratio)
    return lost


def text_scores(docs: DataFrame, training: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probability under the model.

    training is a SQL condition on the input's columns; the model learns from the
    documents that meet it and scores all. Words are lower-cased (A-Z) and
    each text is closed by one more token. Columns: doc_id, trained, n_tokens,
    n_known (tokens that occur in training), train_tokens, base_score (by single
    words alone) and score. A null text is empty. Rows that share an id are
    scored together as one document; rows without an id are left out.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(F.expr(training), F.lit(False)).alias("trained")).where(
        "doc_id is not null")
    frequent, frequent_counts = frequent_words(texts, buckets)
    frequent_before = frequent >> np.uint64(16)

    def tokens(parts):
        waiting, size = [], 0
        for part in parts:
            # The lowest bit of a text's number tells whether the model learns from it.
            ids = part["doc_id"].to_numpy() * 2 + part["trained"].to_numpy(zero_copy_only=False)
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                words, first = word_hashes(data, bounds, FOLDED)
                words = np.insert(words, first[1:], END)
                before = np.concatenate(([END], words[:-1])) >> np.uint64(16)
                first = first + np.arange(len(first))
                waiting.append((words, before, ids[at + owners(first)]))
                size += len(words)
                if size >= PACK_TOKENS:
                    yield from _packed_tokens(*map(np.concatenate, zip(*waiting)), frequent, buckets)
                    waiting, size = [], 0
                    free_memory()
        if size:
            yield from _packed_tokens(*map(np.concatenate, zip(*waiting)), frequent, buckets)
        del waiting
        free_memory()

    def count(table: pa.Table) -> pa.Table:
        """One bucket's share of every text's score, and its pairs by earlier word."""
        free_memory()
        # Columns are filled and sorted one by one, so that few copies of a bucket's tokens exist at a time.
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["texts"]])
        words, before, texts = (np.empty(ends[-1], kind) for kind in (np.uint64, np.uint64, np.int64))
        for end, *row in zip(ends.tolist(), *(table[c] for c in _TOKENS)):
            known, counts, earlier, which, of = (
                unpack([x], kind) for x, kind in zip(row, (np.uint64, np.int32, np.uint64, np.int32, np.int64)))
            part = slice(end - len(of), end)
            words[part], before[part], texts[part] = np.repeat(known, counts), earlier[which], of
        order = np.lexsort((before, words))
        words = words[order]
        before = before[order]
        texts = texts[order]
        del order
        learned = (texts & 1).astype(np.int32)
        new_word = np.ones(len(words), bool)
        new_word[1:] = words[1:] != words[:-1]
        new_pair = new_word.copy()
        new_pair[1:] |= before[1:] != before[:-1]
        word, pair = (np.cumsum(x, dtype=np.int32) - 1 for x in (new_word, new_pair))
        words_count = np.add.reduceat(learned, np.flatnonzero(new_word))
        pairs_count = np.add.reduceat(learned, np.flatnonzero(new_pair))
        common = _places(words[new_word], frequent)
        distinct = int(((words_count > 0) & (common < 0)).sum())
        if len(frequent):
            words_count = np.where(common >= 0, frequent_counts[common], words_count)
        del words
        stats = [int(learned.sum(dtype=np.int64)), distinct] + [
            int((pairs_count == r).sum()) for r in range(1, RARE + 2)]
        rows = [{"kind": "stats", "bucket": 0, "stats": stats}]

        # Each text's sums over this bucket's words.
        own = np.unique(texts)
        n = len(own)
        plus, fixed = np.zeros(n), np.zeros(n)
        tally = np.zeros((n, RARE + 3), np.int32)  # tokens, known, pairs by count 0 to RARE
        for at in range(0, len(texts), SUM_TOKENS):
            part = slice(at, at + SUM_TOKENS)
            of, single, seen = np.searchsorted(own, texts[part]), words_count[word[part]], pairs_count[pair[part]]
            alone = np.log10(single + 1.0)
            rest = np.where(seen > RARE, np.log10(np.maximum(seen - TAIL, 1e-9)), 0.0)
            rest += np.where(seen == 0, alone, 0.0) - np.where(single > 0, np.log10(np.maximum(single, 1)), 0.0)
            plus += _sums(of, n, alone)
            fixed += _sums(of, n, rest)
            tally[:, 0] += np.bincount(of, minlength=n).astype(np.int32)
            tally[:, 1] += _sums(of, n, single > 0).astype(np.int32)
            for r in range(RARE + 1):
                tally[:, 2 + r] += _sums(of, n, seen == r).astype(np.int32)
        rows += _by_bucket("texts", (own >> 1) % buckets, buckets, own, plus, fixed, tally)

        # Pairs seen in training, by earlier word: how many of each count, and their words' counts.
        del plus, fixed, tally
        first = np.flatnonzero(new_pair)[pairs_count > 0]
        earlier, of = np.unique(before[first], return_inverse=True)
        kinds = np.minimum(pairs_count[pairs_count > 0], RARE + 1) - 1
        pairs = np.bincount(of * (RARE + 1) + kinds, minlength=len(earlier) * (RARE + 1))
        followers = _sums(of, len(earlier), words_count[word[first]] + 1.0).astype(np.int64)
        pairs = pairs.reshape(-1, RARE + 1)
        for i, at in enumerate(_places(frequent_before, earlier)):
            if at >= 0:
                rows.append({"kind": "frequent", "bucket": i, "stats": [int(followers[at]), *pairs[at].tolist()]})
        rest = np.flatnonzero(_places(earlier, np.sort(frequent_before)) < 0)
        rows += _by_bucket("earlier", _bucket(earlier[rest], buckets), buckets, earlier[rest],
                           followers[rest], pairs[rest].astype(np.int64))
        unseen = np.flatnonzero((pairs_count == 0)[pair])
        before, texts = before[unseen], texts[unseen]
        rows += _by_bucket("unseen", np.where(_places(before, np.sort(frequent_before)) >= 0,
                                              (texts >> 1) % buckets, _bucket(before, buckets)),
                           buckets, before, texts)
        return pa.Table.from_pylist(rows, _PARTS_ARROW)

    counted = reused(texts.mapInArrow(tokens, _ddl(_TOKENS_ARROW)).groupBy("bucket").applyInArrow(
        count, _ddl(_PARTS_ARROW)))
    totals = counted.where("kind = 'stats'").agg(
        *(F.sum(F.get("stats", F.lit(i))) for i in range(RARE + 3))).first()
    train_tokens, distinct, *pairs = (int(x or 0) for x in totals)
    distinct += int((frequent_counts > 0).sum())
    lost, space = discounts(pairs), train_tokens + distinct + 1

    # The frequent words' own sums, a bounded number of rows.
    common = {r["bucket"]: r for r in counted.where("kind = 'frequent'").groupBy("bucket").agg(
        *(F.sum(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(RARE + 2))).collect()}
    common_seen = [{"keys": pack(frequent_before[i:i + 1]), "a": pack(np.array([r["s0"]], np.int64)),
                    "b": pack(np.array([r[f"s{k + 1}"] for k in range(RARE + 1)], np.int64))}
                   for i, r in common.items()]

    def weigh(table: pa.Table) -> pa.Table:
        """Sum over each text's unseen pairs of log10(backoff weight * count of the earlier word)."""
        free_memory()
        seen, unseen = ([r for r in table.to_pylist() if r["kind"] == kind] for kind in ("earlier", "unseen"))
        if not unseen:
            return pa.Table.from_pylist([], _PARTS_ARROW)
        seen += common_seen
        keys = unpack([r["keys"] for r in unseen], np.uint64)
        texts = unpack([r["a"] for r in unseen], np.int64)
        earlier = unpack([r["keys"] for r in seen], np.uint64)
        earlier, of = np.unique(earlier, return_inverse=True)
        followers = np.concatenate([np.zeros(0, np.int64), *(unpack([r["a"]], np.int64) for r in seen)])
        tally = np.concatenate([np.zeros((0, RARE + 1), np.int64), *(
            unpack([r["b"]], np.int64).reshape(-1, RARE + 1) for r in seen)])
        free = _sums(of, len(earlier), tally @ lost)
        left = 1 - _sums(of, len(earlier), followers) / space
        at = np.minimum(np.searchsorted(earlier, keys), max(0, len(earlier) - 1))
        value = np.zeros(len(keys))  # a word never seen before another has the weight 1
        if len(earlier):
            value = np.where(earlier[at] == keys, np.log10(free / left)[at], 0.0)
        own, text = np.unique(texts, return_inverse=True)
        return pa.Table.from_pylist(_by_bucket("weights", (own >> 1) % buckets, buckets, own,
                                               _sums(text, len(own), value)), _PARTS_ARROW)

    weights = counted.where("kind in ('earlier', 'unseen')").groupBy("bucket").applyInArrow(
        weigh, _ddl(_PARTS_ARROW))
    result = pa.schema([("doc_id", pa.int64()), ("trained", pa.bool_())] + [
        (c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")] + [
        ("base_score", pa.float64()), ("score", pa.float64())])

    def add(table: pa.Table) -> pa.Table:
        free_memory()
        sums, more = ([r for r in table.to_pylist() if r["kind"] == kind] for kind in ("texts", "weights"))
        own, text = np.unique(unpack([r["keys"] for r in sums], np.int64), return_inverse=True)
        n = len(own)
        plus, fixed = (_sums(text, n, unpack([r[c] for r in sums], np.float64)) for c in ("a", "b"))
        parts = np.concatenate([unpack([r["c"]], np.int32).reshape(-1, RARE + 3) for r in sums])
        tally = np.stack([_sums(text, n, parts[:, i]) for i in range(RARE + 3)], axis=1)
        kept = np.log10(np.arange(1, RARE + 1) - lost[:RARE])
        score = fixed + tally[:, 3:] @ kept - tally[:, 2] * np.log10(space)
        if more:
            at = np.searchsorted(own, unpack([r["keys"] for r in more], np.int64))
            score += _sums(at, n, unpack([r["a"] for r in more], np.float64))
        tokens, known = tally[:, 0].astype(np.int64), tally[:, 1].astype(np.int64)
        return pa.Table.from_arrays([pa.array(x) for x in (
            own >> 1, (own & 1).astype(bool), tokens, known, np.full(n, train_tokens),
            plus - tokens * np.log10(space), score)], schema=result)

    return counted.where("kind = 'texts'").unionByName(weights).groupBy("bucket").applyInArrow(
        add, _ddl(result))


def _by_bucket(kind: str, bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> list[dict]:
    order = np.argsort(bucket, kind="stable")
    at = np.searchsorted(bucket[order], np.arange(buckets + 1))
    names = _PARTS[:len(columns)]
    return [{"kind": kind, "bucket": i, **{
        name: pack(np.ascontiguousarray(x[order[a:b]]).ravel()) for name, x in zip(names, columns)}}
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())) if b > a]
