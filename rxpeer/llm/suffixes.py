"""Removing byte strings that occur more than once, by refining suffix buckets.

All suffixes of all texts are sorted to a depth of `length` bytes by
bucket-pointer refinement:

1. Suffixes start in the bucket of a q-gram. Of the q-grams in a suffix's first
   `length` bytes, the one with the smallest hash names the bucket, so equal
   strings share a bucket, and consecutive suffixes that share their q-gram form
   one run that is handled as one entry.
2. Buckets with a single run are final: nothing in them repeats. Runs whose
   whole content occurs again are final too: all of it repeats.
3. The suffixes of the remaining runs are refined one by one. A bucket
   identifier for each position's first half is worked out once; the
   identifier at the later offset, half a string on, is reused to refine it to
   the full depth. Suffixes that still share a bucket repeat.

Buckets are named by 64-bit Rabin-Karp hashes (see `tokens`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.repeats import (
    PACKED, PACKED_ARROW, Covered, as_table, batches, bucket_count, found_rows, identified, packed,
    repeated_places,
)
from rxpeer.llm.tokens import (
    BYTES, free_memory, gram, mix, pack, prefix_sums, ranges, runs, text_slices, unpack,
)
from rxpeer.workspace import reused

SLICE_BYTES = 1 << 20
PACK_RUNS = 1 << 19
#: From so many different contents of a bucket in one packing on, the packing
#: passes them to the last step itself and sends on only one of them.
HOT_CONTENTS = 64

RUNS = ("bucket bigint, anchors binary, contents binary, texts binary, starts binary, "
        "lasts binary, marks binary")
_RUNS_ARROW = pa.schema([("bucket", pa.int64())] + [
    (c, pa.binary()) for c in ("anchors", "contents", "texts", "starts", "lasts", "marks")])
SORTED = "home bigint, final boolean, texts binary, starts binary, lasts binary, marks binary"
_SORTED_ARROW = pa.schema([("home", pa.int64()), ("final", pa.bool_())] + [
    (c, pa.binary()) for c in ("texts", "starts", "lasts", "marks")])
KEPT = ("doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start:bigint,end:bigint>>, kept binary")
_KEPT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("kept", pa.binary())])

#: Marks of a run: its content occurs elsewhere; its bucket is known to be shared.
REPEATED, SHARED = 1, 2


def _window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    # Smallest key of each window: the rest of one block, then the start of the next.
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def suffix_runs(data: np.ndarray, bounds: np.ndarray, length: int, q: int):
    """(anchors, contents, rows, starts, lasts) of the runs of suffixes that share a q-gram."""
    n = len(data)
    sizes = np.diff(bounds)
    if n < length or sizes.max() < length:
        none = np.zeros(0, np.uint64)
        return none, none, *(np.zeros(0, np.int64),) * 3
    sums = prefix_sums(BYTES[data])
    grams = gram(sums, slice(0, n - q + 1), slice(q, n + 1))
    place = np.uint64((1 << n.bit_length()) - 1)
    keys = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minimum(keys, length - q + 1) & place).astype(np.int64)
    change = np.zeros(n + 1, np.int32)
    long = sizes >= length
    np.add.at(change, bounds[:-1][long], 1)
    np.add.at(change, bounds[1:][long] - length + 1, -1)
    valid = np.cumsum(change[:len(anchor)]) > 0
    head = np.ones(len(anchor), bool)
    head[1:] = anchor[1:] != anchor[:-1]
    head[bounds[:-1][long]] = True
    after_gap = valid.copy()
    after_gap[1:] &= ~valid[:-1]
    starts = np.flatnonzero((head | after_gap) & valid)
    row = np.searchsorted(bounds, starts, "right") - 1
    end_of_text = bounds[row + 1] - length
    lasts = np.minimum(np.append(starts[1:], n) - 1, end_of_text)
    spot = anchor[starts]
    contents = mix(gram(sums, starts, lasts + length) + (spot - starts).astype(np.uint64))
    return grams[spot], contents, row, starts - bounds[row], lasts - bounds[row]


def _sorted_runs(anchors, contents, texts, starts, lasts, marks):
    """Runs in order of (anchor, content, text, start), with what their groups show."""
    order = np.lexsort((starts, texts, contents, anchors))
    anchors, contents, texts, starts, lasts, marks = (
        x[order] for x in (anchors, contents, texts, starts, lasts, marks))
    new_anchor, new = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = anchors[1:] != anchors[:-1]
    new[1:] = new_anchor[1:] | (contents[1:] != contents[:-1])
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    lead = first[group]
    elsewhere = (texts != texts[lead]) | (starts != starts[lead])
    repeated = np.add.reduceat((elsewhere | (marks & REPEATED > 0)).astype(np.int64), first) > 0
    bucket = np.cumsum(new_anchor) - 1
    different = np.bincount(bucket[first])
    shared = np.maximum.reduceat(marks & SHARED, np.flatnonzero(new_anchor)) > 0
    return ((anchors, contents, texts, starts, lasts, marks), new, repeated[group],
            different[bucket], shared[bucket])


def _answer(final, texts, starts, lasts, marks, homes) -> list[dict]:
    home = texts % homes
    order = np.argsort(home, kind="stable")
    home, texts, starts, lasts, marks = (x[order] for x in (home, texts, starts, lasts, marks))
    at = runs(home)
    return [{"home": int(home[a]), "final": final, "texts": pack(texts[a:b]),
             "starts": pack(starts[a:b]), "lasts": pack(lasts[a:b]), "marks": pack(marks[a:b])}
            for a, b in zip(at[:-1], at[1:]) if b > a]


def _packed_runs(columns, buckets: int) -> list[dict]:
    # Settles what repeats within one packing; sends on one run of each content.
    marks = np.zeros(len(columns[0]), np.uint8)
    columns = (*columns[:3], columns[3].astype(np.int32), columns[4].astype(np.int32), marks)
    columns, new, repeated, different, _ = _sorted_runs(*columns)
    _, _, texts, starts, lasts, _ = columns
    hot = new & (different > HOT_CONTENTS)
    rows = [{"bucket": r["home"], "anchors": b"", "contents": b"", **r} for r in
            _answer(True, *(x[repeated] for x in (texts, starts, lasts)), marks[repeated], buckets)
            + _answer(False, texts[hot], starts[hot], lasts[hot],
                      (repeated * REPEATED).astype(np.uint8)[hot], buckets)]
    for r in rows:
        # An answer has no anchors; its first mark says whether it is final.
        r["marks"] = bytes([r.pop("final")]) + r["marks"]
        r.pop("home")
    marks = (repeated * REPEATED + (different > HOT_CONTENTS) * SHARED).astype(np.uint8)
    anchors = columns[0]
    one = np.ones(len(anchors), bool)
    one[1:] = anchors[1:] != anchors[:-1]
    send = np.where(different > HOT_CONTENTS, one, new)
    sent = [x[send] for x in (*columns[:5], marks)]
    bucket = (sent[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    at = runs(bucket)
    names = ("anchors", "contents", "texts", "starts", "lasts", "marks")
    return rows + [{"bucket": int(bucket[a]), **{c: pack(x[a:b]) for c, x in zip(names, sent)}}
                   for a, b in zip(at[:-1], at[1:]) if b > a]


def without_repeated_strings(docs: DataFrame, length: int = 200, q: int = 48,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: byte counts, removed byte spans and the bytes kept.

    A byte goes if it lies in a string of `length` bytes that starts anywhere
    else too, in another text or in the same one; overlaps count. All
    occurrences go, the first one included. Columns: doc_id, n_bytes,
    n_removed, spans (maximal removed byte runs [start, end)) and kept (the
    remaining bytes, which need not be whole characters).

    A null text counts as empty. Rows that repeat an id with the same text are
    one occurrence and each get the same result; rows without an id are left
    out. Other columns are ignored.
    """
    if not 8 <= q <= length:
        raise ValueError("q must lie between 8 and length")
    buckets = bucket_count(docs.sparkSession)
    texts = identified(docs, id_col, text_col, buckets)

    def bucketed(parts):
        waiting, size = [], 0
        for part in parts:
            ids = part["doc_id"].to_numpy()
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                anchors, contents, rows, starts, lasts = suffix_runs(data, bounds, length, q)
                waiting.append((anchors, contents, ids[at + rows], starts, lasts))
                size += len(anchors)
                if size >= PACK_RUNS:
                    yield from batches(_packed_runs([*map(np.concatenate, zip(*waiting))], buckets),
                                       _RUNS_ARROW)
                    waiting, size = [], 0
                    free_memory()
        if size:
            yield from batches(_packed_runs([*map(np.concatenate, zip(*waiting))], buckets),
                               _RUNS_ARROW)
        del waiting
        free_memory()

    def refined(table: pa.Table) -> pa.Table:
        free_memory()
        kinds = (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.uint8)
        # Columns are unpacked straight from the table, without a copy of its rows.
        is_run = [len(anchors.as_buffer()) > 0 for anchors in table["anchors"]]
        out = []
        for r in table.filter(pa.array([not x for x in is_run], pa.bool_())).to_pylist():
            out.append({"home": r["bucket"], "final": bool(r["marks"][0]), "texts": r["texts"],
                        "starts": r["starts"], "lasts": r["lasts"], "marks": r["marks"][1:]})
        if any(is_run):
            columns, new, repeated, different, shared = _sorted_runs(*(
                unpack([x for x, run in zip(table[name], is_run) if run], kind)
                for name, kind in zip(_RUNS_ARROW.names[1:], kinds)))
            _, _, texts, starts, lasts, marks = columns
            final = repeated & (marks == 0)
            # Others of the bucket may hold parts of a content, so each content goes on once.
            open_ = new & ((different > 1) | shared)
            known = (repeated * REPEATED).astype(np.uint8)
            out += _answer(True, texts[final], starts[final], lasts[final], known[final], buckets)
            out += _answer(False, texts[open_], starts[open_], lasts[open_], known[open_], buckets)
        return as_table(out, _SORTED_ARROW)

    runs_ = texts.select("doc_id", "text").mapInArrow(bucketed, RUNS)
    sorted_ = reused(runs_.groupBy("bucket").applyInArrow(refined, SORTED))

    half = length // 2

    def deepened(group: pa.Table, asked: pa.Table) -> pa.Table:
        free_memory()
        wanted = unpack(asked["texts"], np.int64)
        order = np.argsort(wanted, kind="stable")
        wanted = wanted[order]
        starts, lasts = (unpack(asked[c], np.int32)[order] for c in ("starts", "lasts"))
        marks = unpack(asked["marks"], np.uint8)[order]
        ids, found = group["doc_id"].to_numpy(), []
        if len(wanted):
            for at, bounds, data in text_slices(group["text"], SLICE_BYTES):
                own = ids[at:at + len(bounds) - 1]
                low, high = np.searchsorted(wanted, own), np.searchsorted(wanted, own, "right")
                if (high == low).all():
                    continue
                pick = ranges(low, high - low)
                base = np.repeat(bounds[:-1], high - low)
                fits = base + lasts[pick] + length <= np.repeat(bounds[1:], high - low)
                pick, base = pick[fits], base[fits]
                count = (lasts[pick] - starts[pick] + 1).astype(np.int64)
                places = ranges(starts[pick].astype(np.int64), count)
                spot = np.repeat(base, count) + places
                sums = prefix_sums(BYTES[data])
                pointers = gram(sums, slice(0, len(data) - half + 1), slice(half, len(data) + 1))
                # Two halves name the whole string; they overlap by a byte less than none.
                names = mix(pointers[spot] * np.uint64(3) + pointers[spot + length - half])
                if length % 2:
                    names = mix(names + BYTES[data[spot + half]])
                found.append((names, np.repeat(wanted[pick], count), places,
                              np.repeat(marks[pick], count)))
        if not found:
            return as_table([], PACKED_ARROW)
        names, owner, places, known = map(np.concatenate, zip(*found))
        return as_table(packed(names, owner, places, buckets, False, known), PACKED_ARROW)

    open_runs = sorted_.where("not final").drop("final")
    deep = texts.groupBy("home").cogroup(open_runs.groupBy("home")).applyInArrow(deepened, PACKED)
    found = sorted_.where("final").select("home", "texts", "starts", "lasts").unionByName(
        repeated_places(deep, buckets, False))

    def cut(group: pa.Table, places: pa.Table) -> pa.Table:
        free_memory()
        covered, out = Covered(places), []
        ids = group["doc_id"].to_numpy()
        for at, bounds, data in text_slices(group["text"], SLICE_BYTES):
            gone = covered.mask(ids[at:at + len(bounds) - 1], bounds, length)
            total = np.concatenate(([0], np.cumsum(gone)))[bounds]
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                kept, spans = data[a:b], []
                if total[i + 1] > total[i]:
                    own = gone[a:b]
                    edge = runs(own)
                    spans = [{"start": int(s), "end": int(e)}
                             for s, e in zip(edge[:-1], edge[1:]) if own[s]]
                    kept = kept[~own]
                out.append({"doc_id": int(ids[at + i]), "n_bytes": b - a,
                            "n_removed": int(total[i + 1] - total[i]), "spans": spans,
                            "kept": kept.tobytes()})
        return pa.Table.from_pylist(out, _KEPT_ARROW)

    return texts.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(cut, KEPT)


def span_count(spans: str = "spans"):
    """Number of maximal removed runs, as a column."""
    return F.size(spans).cast("bigint")
