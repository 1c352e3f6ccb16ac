"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

The jobs apply the operators of this package to the whole `documents`, `embeddings`
or `pages` table and report digests of the texts they change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.llm import (
    backoff, licenses, lines, main_text, mixing, near_duplicates, packing, quality, search, substrings,
    suffixes, vectors,
)
from rxpeer.sources.tables import read_table


def tokenizer_path() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 20 words that occurred earlier leaves of each document."""
    cut = substrings.without_repeated_passages(read_table(spark, tables_dir, "documents"), 20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.licence_notices(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability under a backoff model of six sevenths of them."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scored = backoff.text_scores(read_table(spark, tables_dir, "documents"), f"not ({held_out})")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    table = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the first of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every repeated string of 200 bytes leaves of each document."""
    cut = suffixes.without_repeated_strings(read_table(spark, tables_dir, "documents"), 200)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document so that sources meet their target weights."""
    mix = mixing.mixed(read_table(spark, tables_dir, "documents"), (3, 1, 2), 1.5, 2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    return packing.packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path(),
                                    4096).drop("ids")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat, exactly or nearly, an earlier one."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(read_table(spark, tables_dir, "pages"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to look for leaked items."""
    return search.ranked_documents(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "benchmark"), k=10)
