"""Loading raw release and register files, and keeping the register current.

Jobs that write take an optional output folder; by default they write under
the session's checkpoint folder, keyed by the input folder.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.operators import register
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.workspace import output_dir
from rxpeer.schemas import REGISTER_COLUMNS, RELEASE_ROW_SCHEMA
from rxpeer.sources import csv_text, tables, versions
from rxpeer.sources.reports import write_table
from rxpeer.sources.text_files import text_file_lines


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # Dynamic partition overwrite: only the partitions present in df are
    # replaced, atomically at job commit; all others are left as they are.
    # Rebalancing on the partition columns first gives each output partition
    # a few files of the advisory size instead of one file per writing task;
    # adaptive execution splits a partition value holding a large share of rows.
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def load_release_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse release lines into the typed table at out/facts, each file loaded once.

    Files listed in out/loaded_files are skipped. Good rows go to out/facts
    and bad lines with their reason to out/quarantine, both partitioned by
    file name and replaced per file, so a run that stops half way and is
    started again reloads exactly the files it had not finished.
    """
    facts_path = os.path.join(out, "facts")
    quarantine_path = os.path.join(out, "quarantine")
    manifest_path = os.path.join(out, "loaded_files")
    if _exists(spark, manifest_path):
        done = spark.read.schema("file_name string, lines bigint").parquet(manifest_path)
        done = bounded_broadcast(done.select("file_name"))
        lines = lines.join(done, "file_name", "left_anti")
    # Both writes read the parse once; a lost block is recomputed from its lineage.
    parsed = csv_text.parse_release_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _replace_partitions(csv_text.good_release_rows(parsed), facts_path, ["file_name"])
        _replace_partitions(csv_text.bad_release_lines(parsed), quarantine_path, ["file_name"])
    finally:
        parsed.unpersist()
    manifest = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    _replace_partitions(manifest, manifest_path, ["file_name"])
    facts = spark.read.schema(RELEASE_ROW_SCHEMA).parquet(facts_path)
    return facts.select(*csv_text.RELEASE_OUTPUT_COLUMNS)


def release_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed prescribing rows of every good release line, resent copies included."""
    out = output_dir(spark, "release_ingest", out_dir, tables_dir)
    return load_release_files(spark, tables.release_lines(spark, tables_dir), out)


def release_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release file: data, blank, bad and good lines and whether the header is usable."""
    return csv_text.release_file_validation(tables.release_lines(spark, tables_dir))


def resent_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resent release file matched to its original and whether the copy is identical."""
    return csv_text.resent_file_check(tables.release_lines(spark, tables_dir))


def register_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_text.register_snapshot(
        csv_text.parse_register_lines(tables.register_lines(spark, tables_dir)))


def register_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The new register snapshot, one row per PracNo; bad lines are written to a quarantine table."""
    out = output_dir(spark, "register_ingest", out_dir, tables_dir)
    parsed = csv_text.parse_register_lines(tables.register_lines(spark, tables_dir))
    write_table(csv_text.bad_register_lines(parsed), os.path.join(out, "quarantine"))
    return csv_text.register_snapshot(parsed)


def register_refresh_merge(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Upsert the new snapshot into the register table and report each practice's change.

    The register table at <out>/register starts as a copy of the practices
    table. Each merge that changes it writes a new version and leaves the one it
    was read from, so an interrupted run leaves the register whole. Merging the same
    snapshot again writes nothing. The report compares the snapshot with the
    practices table given.
    """
    out = output_dir(spark, "register_refresh_merge", out_dir, tables_dir)
    reg_path = os.path.join(out, "register")
    practices_df = tables.practices(spark, tables_dir)
    snapshot = register_snapshot(spark, tables_dir)
    current = versions.read_current(spark, reg_path)
    merged = register.refresh_merge(practices_df if current is None else current, snapshot)
    if current is None or not merged.where("change in ('inserted', 'updated')").isEmpty():
        versions.write_next(merged.select(*REGISTER_COLUMNS), reg_path)
    return register.refresh_merge(practices_df, snapshot)


def region_reassignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices whose region changes in the new snapshot, with the items they would move."""
    return register.region_reassignment(tables.practices(spark, tables_dir),
                                        register_snapshot(spark, tables_dir),
                                        tables.prescribing(spark, tables_dir))


def release_ingest_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """release_ingest for release CSV files on disk (a file, folder or glob) into out_dir."""
    return load_release_files(spark, text_file_lines(spark, path), out_dir)


def release_file_validation_files(spark: SparkSession, path: str) -> DataFrame:
    """release_file_validation for release CSV files on disk."""
    return csv_text.release_file_validation(text_file_lines(spark, path))


def register_ingest_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """register_ingest for register CSV files on disk; bad lines go to out_dir/quarantine."""
    parsed = csv_text.parse_register_lines(text_file_lines(spark, path))
    write_table(csv_text.bad_register_lines(parsed), os.path.join(out_dir, "quarantine"))
    return csv_text.register_snapshot(parsed)
