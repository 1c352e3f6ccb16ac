"""Text files on disk read back as the line tables they were written from."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rxpeer.plans import ingest_jobs
from rxpeer.sources import tables
from rxpeer.sources import csv_text
from rxpeer.sources.csv_text import without_cr
from rxpeer.sources.text_files import text_file_lines
from tests.rows import canon


def _write_files(tables_dir: str, table: str, folder: str) -> None:
    """Write each file of a line table as a text file, lines in line_no order."""
    rows = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pandas()
    rows = rows.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    for name, group in rows.groupby("file_name"):
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("".join(line + "\n" for line in group["line"]))


def _key(row) -> tuple:
    return tuple(str(canon(v)) for v in row)


@pytest.fixture()
def small_splits(spark):
    # Small splits make every file span several blocks read by different tasks.
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("table", ["release_lines", "register_lines"])
def test_text_file_lines_round_trip(spark, sf0001, scratch_dir, small_splits, table):
    _write_files(sf0001, table, scratch_dir)
    got = text_file_lines(spark, scratch_dir)
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 1
    expected = (tables.read_table(spark, sf0001, table).dropDuplicates(["file_name", "line_no"])
                .select("file_name", "line_no", without_cr("line").alias("line")))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_release_files_load_like_the_line_table(spark, sf0001, scratch_dir, small_splits):
    files = os.path.join(scratch_dir, "files")
    os.makedirs(files)
    _write_files(sf0001, "release_lines", files)
    from_files = ingest_jobs.release_ingest_files(spark, files, os.path.join(scratch_dir, "a"))
    from_table = ingest_jobs.release_ingest(spark, sf0001, os.path.join(scratch_dir, "b"))
    assert sorted(map(_key, from_files.collect())) == sorted(map(_key, from_table.collect()))
    validation = {r["file_name"]: tuple(r) for r in
                  ingest_jobs.release_file_validation_files(spark, files).collect()}
    assert validation == {r["file_name"]: tuple(r) for r in
                          ingest_jobs.release_file_validation(spark, sf0001).collect()}


def test_register_files_load_like_the_line_table(spark, sf001, scratch_dir, small_splits):
    files = os.path.join(scratch_dir, "files")
    os.makedirs(files)
    _write_files(sf001, "register_lines", files)
    from_files = ingest_jobs.register_ingest_files(spark, files, os.path.join(scratch_dir, "a"))
    from_table = ingest_jobs.register_ingest(spark, sf001, os.path.join(scratch_dir, "b"))
    assert sorted(map(_key, from_files.collect())) == sorted(map(_key, from_table.collect()))


def test_release_file_stream_matches_batch_ingest(spark, sf0001, scratch_dir, small_splits):
    from rxpeer.streaming import release_stream
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _write_files(sf0001, "release_lines", landing)
    out = os.path.join(scratch_dir, "stream")
    query = release_stream.start_release_file_stream(spark, landing, out, max_files_per_trigger=2)
    query.awaitTermination()
    got = release_stream.loaded_rows(spark, out)
    lines = tables.release_lines(spark, sf0001)
    identical = csv_text.resent_file_check(lines).filter("identical").select("file_name")
    expected = csv_text.good_release_rows(csv_text.parse_release_lines(lines)).join(
        identical, "file_name", "left_anti")
    assert sorted(map(_key, got.collect())) == sorted(
        map(_key, expected.select(*got.columns).collect()))


def test_line_endings_and_a_last_line_without_newline(spark, scratch_dir, small_splits):
    # Made-up file: CRLF endings, a blank line, a quoted comma, no newline at the end,
    # and enough lines to span several 256-byte blocks.
    body = ["h1,h2", "x,1", "", 'y,"q,1"'] + [f"row{i},{i}" for i in range(100)]
    with open(os.path.join(scratch_dir, "f.csv"), "w", newline="") as out:
        out.write("\r\n".join(body))
    got = sorted((r["line_no"], r["line"]) for r in text_file_lines(spark, scratch_dir).collect())
    assert got == list(enumerate(body, start=1))
