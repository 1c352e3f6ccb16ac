"""Ranked full-text search: the best documents for each of many queries.

The texts are read twice and never shuffled. The first pass counts documents,
terms and the documents that hold each query term; the second one scores. In the
second pass a task takes slices of documents and groups those of a slice, for each
query, by their presence mask: a bitmap of the query's terms that they hold. The
greatest score that a mask allows follows from its terms alone, so masks are
evaluated in descending order of it, until no further one can reach the k best
found so far. Each task keeps only k documents for each query.

Queries are handled in blocks, each of which is small enough for every task to
hold. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.llm.tokens import FOLDED, free_memory, owners, ranges, text_slices, word_hashes

SLICE_BYTES = 1 << 22
#: About as many queries, and bytes of their texts, form a block.
BLOCK_QUERIES, BLOCK_BYTES = 256, 1 << 22
#: Documents of a slice that are scored at once.
SCORED = 256

#: ASCII characters other than letters and digits separate terms.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

FOUND = "item_id bigint, doc_id bigint, score bigint"


def query_terms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, ids, first, places): distinct terms, and where each query's own ones lie among them."""
    item, term = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    ids = rows["item_id"].to_numpy()
    for at, bounds, data in text_slices(rows["text"], SLICE_BYTES):
        hashes, first = word_hashes(data, bounds, FOLDED, GAPS)
        item.append(ids[at + owners(first)])
        term.append(hashes)
    terms, place = np.unique(np.concatenate(term), return_inverse=True)
    ids, own = np.unique(np.concatenate(item), return_inverse=True)
    pairs = np.unique(own * np.int64(len(terms)) + place) if len(terms) else np.zeros(0, np.int64)
    first = np.searchsorted(pairs, np.arange(len(ids) + 1) * np.int64(len(terms)))
    return terms, ids, first, pairs % max(1, len(terms))


def occurrences(texts: pa.Array, terms: np.ndarray):
    """Slices of texts as (first row, terms of each row, terms found, their rows, their counts).

    What is found is ordered by term, then row.
    """
    for at, bounds, data in text_slices(texts, SLICE_BYTES):
        hashes, first = word_hashes(data, bounds, FOLDED, GAPS)
        spot = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = np.flatnonzero(terms[spot] == hashes)
        rows = len(first) - 1
        pairs, count = np.unique(spot[known] * np.int64(rows) + owners(first)[known], return_counts=True)
        yield at, np.diff(first), pairs // rows, pairs % rows, count


class BestDocuments:
    """The k best documents of one query so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, lengths: np.ndarray, first: np.ndarray, rows: np.ndarray, counts: np.ndarray):
        """Looks for better documents in a slice.

        first gives each term's first entry among rows and counts.
        """
        begin, size = first[self.terms], first[self.terms + 1] - first[self.terms]
        entry = ranges(begin, size)
        if not len(entry):
            return
        often = np.zeros((len(ids), len(self.terms)), np.int64)
        often[rows[entry], np.repeat(np.arange(len(size)), size)] = counts[entry]
        # No document scores more for a term than the shortest one would with the greatest count.
        most = self.weights * saturation(often.max(axis=0), lengths.min())
        if most.sum() < self.least():
            return
        bits = np.packbits(often > 0, axis=1)
        masks, group = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_inverse=True)
        present = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(size))
        bound = (present @ most.astype(np.float64)).astype(np.int64)  # exact: far below 2**53
        order = np.argsort(-bound[group], kind="stable")
        bound = bound[group[order]]
        at = 0
        while at < len(order) and bound[at] >= self.least():
            part = order[at:at + SCORED]
            scores = (self.weights * saturation(often[part], lengths[part, None])).sum(axis=1)
            self._keep(ids[part], scores)
            at += SCORED

    def _keep(self, ids: np.ndarray, scores: np.ndarray):
        good = scores >= self.least()
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[best], scores[best]


def saturation(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much `count` occurrences of a term tell, in millionths: it grows ever more slowly."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def _best_of_block(texts: DataFrame, rows: pa.Table, k: int) -> DataFrame | None:
    terms, item_ids, first_place, places = query_terms(rows)
    if not len(terms):
        return None

    def counted(parts):
        total = np.zeros(len(terms) + 2, np.int64)
        for part in parts:
            for _, lengths, term, _, _ in occurrences(part["text"], terms):
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += (lengths > 0).sum(), lengths.sum()
        some = np.flatnonzero(total)
        free_memory()
        yield pa.record_batch({"number": pa.array(some), "total": pa.array(total[some])})

    totals = np.zeros(len(terms) + 2, np.int64)
    for r in texts.select("text").mapInArrow(counted, "number bigint, total bigint").groupBy("number").agg(
            F.sum("total").alias("total")).collect():  # at most one row for each term of the block
        totals[r["number"]] = r["total"]
    holding, documents, all_terms = totals[:-2], int(totals[-2]), int(totals[-1])
    if not documents:
        return None
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                        for df in holding.tolist()], np.int64)

    def searched(parts):
        best = [BestDocuments(places[a:b], weights[places[a:b]], k)
                for a, b in zip(first_place[:-1], first_place[1:])]
        for part in parts:
            ids = part["doc_id"].to_numpy(zero_copy_only=False)
            for at, lengths, term, row, count in occurrences(part["text"], terms):
                relative = 10 + 90 * lengths * documents // all_terms
                first = np.searchsorted(term, np.arange(len(terms) + 1))
                for query in best:
                    query.add(ids[at:at + len(lengths)], relative, first, row, count)
        free_memory()
        yield pa.record_batch({
            "item_id": pa.array(np.repeat(item_ids, [len(q.ids) for q in best])),
            "doc_id": pa.array(np.concatenate([q.ids for q in best])),
            "score": pa.array(np.concatenate([q.scores for q in best]))})

    return texts.mapInArrow(searched, FOUND)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", query_id_col: str = "item_id",
                     query_text_col: str = "text") -> DataFrame:
    """The k best documents for each query: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII; A-Z
    equal a-z. A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) for N documents
    with a term, df of which hold this one. A document's relative length is 10 plus 90 times
    its terms over the average of the N documents. It scores, for each distinct term of
    the query, the weight times `saturation` of its count and that length, all in whole numbers.
    Documents with equal scores are ranked by id, and those that score nothing are left out.

    Null and empty texts have no terms. Repeated rows of documents count and are ranked one
    by one; several rows of one query id form one query. Rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id is not null")
    asked = queries.select(F.col(query_id_col).cast("bigint").alias("item_id"),
                           F.col(query_text_col).alias("text")).where("item_id is not null")
    size = asked.agg(F.count_distinct("item_id").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = 1 + max(size["n"] // BLOCK_QUERIES, (size["bytes"] or 0) // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_best_of_block(texts, asked.where(block == b).toArrow(), k) for b in range(blocks)]
    found = [x for x in found if x is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
