"""Removing passages that already occurred earlier in the corpus.

Every window of `length` consecutive words gets a Rabin-Karp hash. The hashes
are counted in Spark, and windows whose words also start earlier (in a text
with a smaller id, or earlier in the same text) merge into maximal intervals,
which are cut out. The first occurrence of each passage stays.

Windows are told apart by 64-bit hashes: over n windows, about n*n / 2**65
pairs of different windows are taken for equal (5e-4 pairs over 1e8 windows).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxpeer.llm.repeats import (
    PACKED, PACKED_ARROW, Covered, batches, bucket_count, identified, packed, repeated_places,
)
from rxpeer.llm.tokens import gram, owners, prefix_sums, runs, text_slices, word_hashes, word_ranges

#: Bytes of text hashed at a time, and windows packed at a time, in one task.
SLICE_BYTES = 1 << 21
PACK_WINDOWS = 1 << 20

KEPT = ("doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start:bigint,end:bigint>>, text string")
_KEPT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("text", pa.string())])


def window_hashes(data: np.ndarray, bounds: np.ndarray, length: int):
    """(hashes, rows, places) of all windows that lie within one text."""
    words, first = word_hashes(data, bounds)
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = owners(first)
    at = np.flatnonzero(row[:len(row) - length + 1] == row[length - 1:])
    return gram(prefix_sums(words), at, at + length), row[at], (at - first[row[at]]).astype(np.int32)


def without_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """One row per document: word counts, removed word spans and the words kept.

    Columns: doc_id, n_words, n_removed, spans (word positions [start, end)
    of the maximal removed runs) and text (kept words joined by one space).
    A null or empty text has no words and gives an empty text. Texts shorter
    than `length` words stay whole. Rows that repeat an id with the same text
    count as one occurrence and each get the same result; rows without an id
    are left out. Other columns are ignored.
    """
    buckets = bucket_count(docs.sparkSession)
    texts = identified(docs, id_col, text_col, buckets)

    def hashed(parts):
        waiting, size = [], 0
        for part in parts:
            ids = part["doc_id"].to_numpy()
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                hashes, rows, places = window_hashes(data, bounds, length)
                waiting.append((hashes, ids[at + rows], places))
                size += len(hashes)
                if size >= PACK_WINDOWS:
                    yield from batches(packed(*map(np.concatenate, zip(*waiting)), buckets, True),
                                       PACKED_ARROW)
                    waiting, size = [], 0
        if size:
            yield from batches(packed(*map(np.concatenate, zip(*waiting)), buckets, True),
                               PACKED_ARROW)

    found = repeated_places(texts.select("doc_id", "text").mapInArrow(hashed, PACKED), buckets, True)

    def cut(group: pa.Table, places: pa.Table) -> pa.Table:
        covered, out = Covered(places), []
        ids = group["doc_id"].to_numpy()
        for at, bounds, data in text_slices(group["text"], SLICE_BYTES):
            starts, ends, first = word_ranges(data, bounds)
            gone = covered.mask(ids[at:at + len(bounds) - 1], first, length)
            total = np.concatenate(([0], np.cumsum(gone)))[first]
            raw = data.tobytes()
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                words, spans = raw[bounds[i]:bounds[i + 1]].split(), []
                if total[i + 1] > total[i]:
                    own = gone[a:b]
                    edge = runs(own)
                    spans = [{"start": int(s), "end": int(e)}
                             for s, e in zip(edge[:-1], edge[1:]) if own[s]]
                    words = [w for w, g in zip(words, own.tolist()) if not g]
                out.append({"doc_id": int(ids[at + i]), "n_words": b - a,
                            "n_removed": int(total[i + 1] - total[i]), "spans": spans,
                            "text": b" ".join(words).decode()})
        return pa.Table.from_pylist(out, _KEPT_ARROW)

    return texts.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(cut, KEPT)
