"""Finding strings that occur more than once in a corpus, by their hashes.

Tasks that read texts pack the hashes of their strings, each with the text and
the place it starts at, into one row per hash bucket. A bucket's task sorts
its hashes and answers which places hold a repeated string, packed again into
one row per group of texts. Strings that repeat within one packing are settled
there and sent on only once, so a string held by a third of all texts adds one
entry per packing to its bucket and not one per occurrence.

Texts are grouped by id modulo a prime number ("home"), which both Spark and
numpy compute alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.llm.tokens import pack, ranges, runs, unpack

PACKED = "bucket bigint, settled boolean, hashes binary, texts binary, places binary, marks binary"
FOUND = "home bigint, texts binary, starts binary, lasts binary"


def bucket_count(spark: SparkSession) -> int:
    """A prime number of buckets, two or more for each shuffle partition.

    Every bucket may answer every group of texts, so the number of packed rows
    is up to the square of this number.
    """
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def identified(docs: DataFrame, id_col: str, text_col: str, homes: int) -> DataFrame:
    """Columns doc_id, text and home of the rows that have an id."""
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .where("doc_id is not null")
            .withColumn("home", F.expr(f"pmod(doc_id, {homes}L)")))


def found_rows(texts: np.ndarray, starts: np.ndarray, lasts: np.ndarray, homes: int) -> list[dict]:
    """One row per home of the runs of starting places [start, last] in the texts."""
    home = texts % homes
    order = np.argsort(home, kind="stable")
    home, texts, starts, lasts = home[order], texts[order], starts[order], lasts[order]
    at = runs(home)
    return [{"home": int(home[a]), "texts": pack(texts[a:b]), "starts": pack(starts[a:b]),
             "lasts": pack(lasts[a:b])} for a, b in zip(at[:-1], at[1:]) if b > a]


def _groups(hashes: np.ndarray, texts: np.ndarray, places: np.ndarray):
    """Sorted entries with, for each, its group's first entry and whether the group repeats."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    member = same.copy()
    member[:-1] |= same[1:]
    # Only groups of several entries need the order of their places.
    many = np.flatnonzero(member)
    sub = order[many]
    order[many] = sub[np.lexsort((places[sub], texts[sub], hashes[many]))]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(hashes))))
    lead = order[first]
    # Entries with the same text and place are one occurrence, read from a repeated row.
    elsewhere = (texts[order] != texts[lead]) | (places[order] != places[lead])
    return order, hashes, ~same, first, elsewhere


def _repeating(first: np.ndarray, new: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Whether any entry of each entry's group gives evidence."""
    count = np.add.reduceat(evidence.astype(np.int64), np.flatnonzero(new)) if len(new) else evidence
    return (count > 0)[np.cumsum(new) - 1]


def packed(hashes: np.ndarray, texts: np.ndarray, places: np.ndarray, buckets: int,
           later: bool, marks: np.ndarray | None = None) -> list[dict]:
    """Rows of PACKED for the strings of one packing.

    later: only occurrences after the first one count as repeats; otherwise
    all do. marks: strings already known to occur elsewhere, whose own places
    need no answer.
    """
    if not len(hashes):
        return []
    places = places.astype(np.int32)
    marks = np.zeros(len(hashes), np.uint8) if marks is None else marks
    order, hashes, new, first, elsewhere = _groups(hashes, texts, places)
    texts, places, marks = texts[order], places[order], marks[order]
    if later:
        settled = elsewhere
        known = np.zeros(len(new), np.uint8)
    else:
        known = _repeating(first, new, elsewhere | (marks > 0))
        settled = known & (marks == 0)
    rows = [{"bucket": r["home"], "settled": True, "hashes": b"", "texts": r["texts"],
             "places": r["starts"], "marks": b""}
            for r in found_rows(texts[settled], places[settled], places[settled], buckets)]
    hashes, texts, places, known = (x[new] for x in (hashes, texts, places, known))
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    at = runs(bucket)
    return rows + [{"bucket": int(bucket[a]), "settled": False, "hashes": pack(hashes[a:b]),
                    "texts": pack(texts[a:b]), "places": pack(places[a:b]),
                    "marks": pack(known[a:b].astype(np.uint8))} for a, b in zip(at[:-1], at[1:])]


def repeated_places(rows: DataFrame, buckets: int, later: bool) -> DataFrame:
    """FOUND rows of the places at which a repeated string starts."""

    def settle(table: pa.Table) -> pa.Table:
        done = table.filter(table["settled"])
        out = [{"home": h, "texts": t, "starts": p, "lasts": p} for h, t, p in
               zip(done["bucket"].to_pylist(), done["texts"].to_pylist(), done["places"].to_pylist())]
        todo = table.filter(pc.invert(table["settled"]))
        hashes, texts = unpack(todo["hashes"], np.uint64), unpack(todo["texts"], np.int64)
        places, marks = unpack(todo["places"], np.int32), unpack(todo["marks"], np.uint8)
        if len(hashes):
            order, hashes, new, first, elsewhere = _groups(hashes, texts, places)
            if later:
                hit = order[elsewhere]
            else:
                known = _repeating(first, new, elsewhere | (marks[order] > 0))
                hit = order[known & (marks[order] == 0)]
            out += found_rows(texts[hit], places[hit], places[hit], buckets)
        return as_table(out, FOUND_ARROW)

    return rows.groupBy("bucket").applyInArrow(settle, FOUND)


PACKED_ARROW = pa.schema([("bucket", pa.int64()), ("settled", pa.bool_()), ("hashes", pa.binary()),
                          ("texts", pa.binary()), ("places", pa.binary()), ("marks", pa.binary())])
FOUND_ARROW = pa.schema([("home", pa.int64()), ("texts", pa.binary()), ("starts", pa.binary()),
                         ("lasts", pa.binary())])


def as_table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def batches(rows: list[dict], schema: pa.Schema):
    """The rows as record batches, none if there are no rows."""
    return as_table(rows, schema).to_batches(max_chunksize=512) if rows else []


class Covered:
    """The places found for one group of texts, by text id."""

    def __init__(self, table: pa.Table):
        texts = unpack(table["texts"], np.int64)
        starts, lasts = unpack(table["starts"], np.int32), unpack(table["lasts"], np.int32)
        order = np.argsort(texts, kind="stable")
        self.texts, self.starts, self.lasts = texts[order], starts[order], lasts[order]

    def mask(self, ids: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
        """Which items lie in a found string of `length` items.

        ids are the text ids of consecutive rows, first their first item numbers.
        """
        low, high = np.searchsorted(self.texts, ids), np.searchsorted(self.texts, ids, "right")
        change = np.zeros(int(first[-1]) + 1, np.int32)
        at = ranges(low, high - low)
        base = np.repeat(first[:-1], high - low)
        limit = np.repeat(first[1:], high - low)
        begin, end = base + self.starts[at], base + self.lasts[at] + length
        fits = end <= limit  # else it was found in another row with the same id
        np.add.at(change, begin[fits], 1)
        np.add.at(change, end[fits], -1)
        return np.cumsum(change[:-1]) > 0
