"""Loading release CSV lines continuously into typed prescribing rows.

Each micro-batch first lands its raw lines in a table partitioned by file
and batch, replacing that batch's partitions, so a replayed batch lands the
same lines again instead of adding copies. Every file the batch touched is
then re-parsed from all its landed lines and its partitions of the typed and
quarantine tables are replaced; a file's header may therefore arrive after
its data lines. Resent files whose lines equal their original's are not
loaded, and leave if they were loaded before the original came. So that a file's
partition can become empty, each one also holds a marker row without a line number. The streaming checkpoint records which source files were consumed,
so a stopped job resumes where it left off.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpeer.operators.joins import bounded_broadcast
from rxpeer.plans.ingest_jobs import _exists, _replace_partitions
from rxpeer.schemas import LINE_SCHEMA, RELEASE_ROW_SCHEMA
from rxpeer.sources import csv_text, text_files
from rxpeer.streaming.sources import parquet_stream

LANDING_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


class ReleaseLineLoader:
    """foreachBatch handler that lands, parses and loads release lines."""

    def __init__(self, out: str):
        self.landing = os.path.join(out, "landing")
        self.facts = os.path.join(out, "facts")
        self.quarantine = os.path.join(out, "quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select("file_name", "line_no", "line").withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        _replace_partitions(landed, self.landing, ["file_name", "batch_id"])
        touched = batch.select("file_name").distinct()
        # A resent file and its original decide each other's fate, so both are re-read.
        partner = F.when(F.col("file_name").endswith(csv_text.RESEND_SUFFIX),
                         F.regexp_replace("file_name", "_resend\\.csv$", ".csv")).otherwise(
            F.regexp_replace("file_name", "\\.csv$", csv_text.RESEND_SUFFIX))
        affected = touched.union(touched.select(partner.alias("file_name"))).distinct()
        lines = landed_lines(spark, self.landing, affected)
        skip = bounded_broadcast(csv_text.resent_file_check(lines).filter("identical").select("file_name"))
        markers = lines.select("file_name").distinct()
        parsed = csv_text.parse_release_lines(lines.join(skip, "file_name", "left_anti"))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for rows, path in ((csv_text.good_release_rows(parsed), self.facts),
                               (csv_text.bad_release_lines(parsed), self.quarantine)):
                _replace_partitions(rows.unionByName(markers, allowMissingColumns=True), path, ["file_name"])
        finally:
            parsed.unpersist()


#: Up to so many files are picked by name, so that only their partitions are listed and read.
NAMED_FILES = 1000


def landed_lines(spark: SparkSession, landing: str, files: DataFrame) -> DataFrame:
    """Every landed line of the files once, whichever batches delivered it."""
    lines = spark.read.schema(LANDING_SCHEMA).parquet(landing)
    names = [r["file_name"] for r in files.limit(NAMED_FILES + 1).collect()]
    lines = (lines.where(F.col("file_name").isin(names)) if len(names) <= NAMED_FILES
             else lines.join(bounded_broadcast(files), "file_name", "left_semi"))
    return lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])


def loaded_rows(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows loaded so far, leaving out resent files identical to their original."""
    facts_path = os.path.join(out, "facts")
    if not _exists(spark, facts_path):
        return spark.createDataFrame([], RELEASE_ROW_SCHEMA)
    facts = spark.read.schema(RELEASE_ROW_SCHEMA).parquet(facts_path).where("line_no is not null")
    return facts.select(*csv_text.RELEASE_OUTPUT_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines that could not be loaded so far, with the reason."""
    return (spark.read.schema("line_no bigint, line string, reason string, file_name string")
            .parquet(os.path.join(out, "quarantine")).where("line_no is not null")
            .select("file_name", "line_no", "line", "reason"))


class ReleaseFileLoader(ReleaseLineLoader):
    """foreachBatch handler for a text file stream: numbers each file's lines, then loads them."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(text_files.number_lines(batch), batch_id)


def start_release_file_stream(spark: SparkSession, folder: str, out: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Start the streaming load of release CSV files landing in folder into out.

    Each file arrives whole in one micro-batch and is read by as many tasks as
    its size calls for; its lines are numbered within the batch.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder).select(*text_files.scan_columns())
    writer = (lines.writeStream.foreachBatch(ReleaseFileLoader(out))
              .option("checkpointLocation", os.path.join(out, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_release_stream(spark: SparkSession, source: str, out: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Start the streaming load from the release-line table at source into out."""
    lines = parquet_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(ReleaseLineLoader(out))
              .option("checkpointLocation", os.path.join(out, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def release_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the release lines of tables_dir until all have arrived; return the loaded rows."""
    from rxpeer.workspace import output_dir
    from rxpeer.sources.tables import table_path
    out = output_dir(spark, "release_stream_ingest", out_dir, tables_dir)
    query = start_release_stream(spark, table_path(tables_dir, "release_lines"), out)
    query.awaitTermination()
    return loaded_rows(spark, out)
