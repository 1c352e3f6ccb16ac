"""Finding stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends. Runs are found from their squares, strings that
occur twice in a row:

1. The suffixes of each text are sorted, with the length that neighbours in that
   order have in common (an enhanced suffix array).
2. Each place between two neighbours splits an interval of suffixes that share d
   words. For a suffix i of the smaller part, a suffix i + d or i - d in the other
   part shows a square with period d that its next word breaks off. The inverse
   suffix array tells whether it is there, so no tree is built.
3. Each square is rotated to the left as far as the words allow. Squares that
   reach the same stretch are one run, with the least of their periods.

Texts are independent of each other, so each task works on slices of whole texts.
Words are compared by 64-bit hashes, within one text only.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.tokens import BASE, free_memory, gram, mix, prefix_sums, ranges, text_slices, word_hashes

SLICE_BYTES = 1 << 20
#: Suffixes that are looked up at once.
LOOK_UP = 1 << 20

RUNS = ("doc_id bigint, n_words bigint, n_removed bigint, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, place, shared) of the suffixes of several texts that lie one after another.

    words are hashes, and ends gives the end of the text that each word belongs to.
    Suffixes end with their text, and those of different texts have nothing in common. order
    lists them sorted, place is its inverse, and shared[i] is a lower bound of the words
    that order[i - 1] and order[i] have in common: the greatest power of two, or 0.
    """
    n = len(words)
    own = mix(words + ends.astype(np.uint64) * np.uint64(BASE))  # a word counts as another one in each text
    order = np.argsort(own)
    new = np.ones(n, bool)
    new[1:] = own[order[1:]] != own[order[:-1]]
    place = np.empty(n, np.int64)
    place[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    shared = np.zeros(n, np.int64)
    width = 1
    while True:
        # Groups of suffixes that share `width` words, each sorted by what follows these.
        alone = new.copy()
        alone[:-1] &= new[1:]
        spots = np.flatnonzero(~alone)
        if not len(spots):
            return order, place, shared
        at = order[spots]
        later = at + width
        inside = later < ends[at]
        follows = np.where(inside, place[np.minimum(later, n - 1)] + 1, 0)
        group = place[at]
        key = group * np.int64(n + 1) + follows
        sort = np.argsort(key)
        key, order[spots] = key[sort], at[sort]
        split = np.zeros(len(spots), bool)
        split[1:] = key[1:] != key[:-1]
        split &= ~new[spots]
        shared[spots[split]] = width
        new[spots[split]] = True
        place[order[spots]] = np.maximum.accumulate(np.where(new[spots], spots, 0))
        width *= 2


def equal_words(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray,
                backwards: bool = False) -> np.ndarray:
    """How many words are equal from a and b on, or before a and b; `most` at most."""
    equal = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        step = 1 << bit
        try_ = np.flatnonzero(equal + step <= most)
        done = equal[try_]
        x, y = ((v[try_] - done - step if backwards else v[try_] + done) for v in (a, b))
        equal[try_] += step * (gram(sums, x, x + step) == gram(sums, y, y + step))
    return equal


def split_intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(left, right): the interval [left, right) of suffixes that each place i splits at i.

    It reaches as far as neighbours have at least shared[i] words in common.
    """
    left, right, open_ = array("q", bytes(8 * len(shared))), array("q", bytes(8 * len(shared))), [0]
    values = shared.tolist()
    values.append(-1)
    for i, value in enumerate(values[1:], 1):
        while values[open_[-1]] > value:
            right[open_.pop()] = i
            if not open_:
                break
        if i < len(shared):
            left[i] = open_[-1] if open_ else 0
            open_.append(i)
    return np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)


def squares(words: np.ndarray, bounds: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square in the texts that the word after it breaks off."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    order, place, shared = suffix_array(words, ends)
    # Up to one word, the lower bound is exact.
    more = np.flatnonzero(shared > 1)
    a, b = order[more - 1] + shared[more], order[more] + shared[more]
    most = np.minimum(np.minimum(ends[order[more - 1]] - a, ends[order[more]] - b), shared[more] - 1)
    shared[more] += equal_words(sums, a, b, most)

    left, right = split_intervals(shared)
    split = np.flatnonzero(shared > 0)
    depth, left, right = shared[split], left[split], right[split]
    first_is_small = split - left <= right - split
    begin = np.where(first_is_small, left, split)
    size = np.where(first_is_small, split - left, right - split)
    other = np.where(first_is_small, split, left), np.where(first_is_small, right, split)
    found = []
    total = np.cumsum(size)
    at = 0
    while at < len(split):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LOOK_UP, "right")))
        part = np.repeat(np.arange(at, to), size[at:to])
        suffix, d = order[ranges(begin[at:to], size[at:to])], depth[part]
        low, high = other[0][part], other[1][part]
        ahead = np.flatnonzero(suffix + d < ends[suffix])
        spot = place[suffix[ahead] + d[ahead]]
        hit = ahead[(spot >= low[ahead]) & (spot < high[ahead])]
        found.append((suffix[hit], d[hit]))
        behind = np.flatnonzero(suffix - d >= starts[suffix])
        spot = place[suffix[behind] - d[behind]]
        hit = behind[(spot >= low[behind]) & (spot < high[behind])]
        found.append((suffix[hit] - d[hit], d[hit]))
        at = to
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, period = map(np.concatenate, zip(*found))
    return start, period


def runs_of_words(words: np.ndarray, bounds: np.ndarray, least: int, times: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs of at least max(least, times * period) words, in order."""
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    sums = prefix_sums(words)
    start, period = squares(words, bounds, sums)
    end = start + 2 * period
    text_start = bounds[np.searchsorted(bounds, start, "right") - 1]
    start = start - equal_words(sums, start, start + period, start - text_start, backwards=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    keep = np.ones(len(start), bool)
    keep[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep &= end - start >= np.maximum(least, times * period)
    return start[keep], end[keep], period[keep]


def without_periodic_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its runs of repeated words, and its text with each run cut to one period.

    Columns: doc_id, n_words, n_removed (words cut), runs (start, length and smallest
    period in words, ordered by start and period) and text (the words left, joined by one
    space). A run has at least `least` words and `times` periods. A word goes if any run
    holds it after that run's first period. Words are split at white space.

    A null text has no words. Repeated rows, also of one id, each get a row of their own, and
    rows without an id keep none. Other columns are ignored.
    """
    if least < 1 or times < 2:
        raise ValueError("a run needs at least one word and two periods")

    def found(parts):
        for part in parts:
            ids = part["doc_id"]
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                words, first = word_hashes(data, bounds)
                start, end, period = runs_of_words(words, first, least, times)
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.cumsum(change[:-1]) == 0
                removed = np.diff(np.concatenate(([0], np.cumsum(~kept)))[first])
                raw, texts = data.tobytes(), []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = raw[a:b].split()
                    if removed[i]:
                        own = [own[k] for k in np.flatnonzero(kept[first[i]:first[i + 1]]).tolist()]
                    texts.append(b" ".join(own))
                owner = np.searchsorted(first, start, "right") - 1
                offsets = np.searchsorted(owner, np.arange(len(first))).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)], fields=list(_RUN))
                yield pa.record_batch({
                    "doc_id": ids.slice(at, len(first) - 1), "n_words": pa.array(np.diff(first)),
                    "n_removed": pa.array(removed), "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
                    "text": pa.array(texts, pa.binary()).cast(pa.string())})
        free_memory()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null").mapInArrow(found, RUNS)
