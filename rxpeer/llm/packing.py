"""Packing tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most one sequence. The pieces' length
histogram, at most one entry per length, is packed shortest-pack-first: lengths
are placed longest first, each into the packs that are shortest so far, and packs
with the same content are handled as one pattern with a count. The patterns are
then joined back to the pieces by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.ranks import ranked
from rxpeer.llm.tokens import BYTES, gram, prefix_sums, ranges, text_slices, word_ranges
from rxpeer.workspace import reused

SLICE_BYTES = 1 << 21
#: Words whose ids a Python worker remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
#: A word of its own that sets words apart when many are encoded at once.
_APART = "\x02"


class WordEncoder:
    """Token ids of words, for tokenizers that treat white space only as a separator."""

    _made: dict[int, "WordEncoder"] = {}

    @classmethod
    def of(cls, vocabulary: str) -> "WordEncoder":
        # One per Python worker, which serves many tasks.
        key = hash(vocabulary)
        if key not in cls._made:
            cls._made = {key: cls(vocabulary)}
        return cls._made[key]

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        apart = self._ids(_APART)
        if len(apart) != 1 or self._ids(f"a {_APART}\n{_APART} b").tolist() != [
                *self._ids("a"), *apart, *apart, *self._ids("b")]:
            raise ValueError("the tokenizer must split at white space and drop it")
        self.apart = apart[0]
        self._forget()

    def _forget(self) -> None:
        # Each known word has a number; its ids are ids[starts[number]:starts[number + 1]].
        self.numbers: dict[int, int] = {}
        self.ids, self.starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        found = []
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            ids = self._ids(f" {_APART} ".join(part))
            ends = np.flatnonzero(ids == self.apart)
            if len(ends) == len(part) - 1:
                bounds = [-1, *ends.tolist(), len(ids)]
                found += [ids[a + 1:b] for a, b in zip(bounds, bounds[1:])]
            else:  # a word holds the separator
                found += map(self._ids, part)
        return found

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the token ids of all words of several texts, and where each text's own begin.

        Words are looked up by a 64-bit hash, so only words new to this worker are encoded.
        """
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        starts, ends, first_word = word_ranges(data, bounds)
        if not len(starts):
            return self.ids[:0], first_word
        hashes, first, own = np.unique(gram(prefix_sums(BYTES[data]), starts, ends), return_index=True,
                                       return_inverse=True)
        number = np.array([self.numbers.get(h, -1) for h in hashes.tolist()])
        new = np.flatnonzero(number < 0)
        if len(new):
            raw = data.tobytes()
            ids = self._encoded([raw[a:b].decode(errors="replace") for a, b in zip(
                starts[first[new]].tolist(), ends[first[new]].tolist())])
            number[new] = len(self.numbers) + np.arange(len(new))
            self.numbers.update(zip(hashes[new].tolist(), number[new].tolist()))
            self.ids = np.concatenate((self.ids, *ids))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids]))
        begin, count = self.starts[number], self.starts[number + 1] - self.starts[number]
        return (self.ids[ranges(begin[own], count[own])],
                np.concatenate(([0], np.cumsum(count[own])))[first_word])


PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "ids binary")


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int, keep_ids: bool,
                 id_col: str, text_col: str) -> DataFrame:
    """Documents as pieces of at most `length` token ids, each document closed by `end_id`."""
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(parts):
        encoder = WordEncoder.of(vocabulary.value)
        for part in parts:
            ids = part["doc_id"].to_pylist()
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                tokens, first = encoder.encode(data, bounds)
                # Every document ends with an id of its own.
                raw = np.insert(tokens, first[1:], np.uint32(end_id)).tobytes()
                first = (4 * (first + np.arange(len(first)))).tolist()
                rows = []
                for i, (begin, stop) in enumerate(zip(first, first[1:])):
                    for a in range(begin, stop, 4 * length):
                        piece = raw[a:min(a + 4 * length, stop)]
                        rows.append((ids[at + i], (a - begin) // 4, len(piece) // 4, zlib.crc32(piece),
                                     (stop - begin) // 4, piece if keep_ids else None))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), [pa.int64()] * 5 + [pa.binary()])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def shortest_pack_first(counts: dict[int, int], length: int) -> tuple[np.ndarray, int]:
    """Packs counted piece lengths; returns (places, number of packs).

    places has rows (piece length, first rank, pieces, first pack, offset): the
    piece of that length and of rank first rank + i lies in pack first pack + i.
    """
    packs: list[tuple[int, int, int, list]] = []  # (used, order, packs alike, [(length, first rank)])
    order = 0
    for size in sorted(counts, reverse=True):
        rank, left, again = 0, counts[size], []
        while left:
            if packs and packs[0][0] + size <= length:
                used, _, alike, members = heapq.heappop(packs)
            else:
                used, alike, members = 0, left, []
            now = min(alike, left)
            if now < alike:  # the other packs of this pattern stay as they are
                order += 1
                heapq.heappush(packs, (used, order, alike - now, [(n, r + now) for n, r in members]))
            order += 1
            heapq.heappush(packs, (used + size, order, now, [*members, (size, rank)]))
            rank, left = rank + now, left - now
    places, first = [], 0
    for used, _, alike, members in sorted(packs):
        offset = 0
        for size, rank in members:
            places.append((size, rank, alike, first, offset))
            offset += size
        first += alike
    return np.array(sorted(places), np.int64).reshape(-1, 5), first


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                     seed: int = 17, keep_ids: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence and offset it is packed at.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's ids as unsigned little-endian 32-bit numbers),
    doc_tokens (ids of the whole document, the closing id included), ids (the
    same bytes as hashed, null unless keep_ids), sequence_id (from 0 without
    gaps) and offset (places within a sequence are filled from 0 without gaps).
    Null and empty texts consist of the closing id alone. Repeated rows are
    packed as documents of their own.

    The tokenizer file must split at white space and drop it.
    """
    pieces = reused(token_pieces(docs, tokenizer_path, length, end_id, keep_ids, id_col, text_col))
    # At most `length` rows, whatever the corpus.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, _ = shortest_pack_first(counts, length)
    keys = places[:, 0] << 44 | places[:, 1]

    def place(parts):
        for part in parts:
            if not len(part):
                continue
            size, rank = (part[c].to_numpy() for c in ("length", "rank"))
            own = places[np.searchsorted(keys, size << 44 | rank, "right") - 1]
            columns = {c: part[c] for c in part.schema.names if c != "rank"}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(own[:, 3] + rank - own[:, 1]), "offset": pa.array(own[:, 4])})

    return (ranked(pieces, ["length"], seed, ["doc_id", "start"])
            .select(*pieces.columns, "rank")
            .mapInArrow(place, PIECES + ", sequence_id bigint, offset bigint"))
