"""Keeping the desogestrel practice-month measure current as releases arrive.

Prescribing rows are read as a stream. Each micro-batch is merged into a
latest-revision facts table (each source file is one delivery, so a replayed
batch or a re-delivered file changes nothing, and a release may be spread over
several files and batches); then only the
practice-months the batch touched are recomputed from that table and
upserted into a measure table partitioned by month. A practice-month whose
latest release no longer has rows of the measure disappears from it. So that
a month can become empty, every written month also holds one marker row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from rxpeer.functions.dates import month_date
from rxpeer.operators.extract import extract
from rxpeer.operators.measures import practice_measure
from rxpeer.plans.facts_table import in_months, merge_releases, releases_in
from rxpeer.plans.ingest_jobs import _exists, _replace_partitions
from rxpeer.schemas import PRACTICE_MEASURE_COLUMNS, PRACTICE_MEASURE_SCHEMA, PRESCRIBING_SCHEMA
from rxpeer.spec import DESOGESTREL, MeasureSpec
from rxpeer.streaming.sources import parquet_stream


class MeasureUpserter:
    """foreachBatch handler: merge the batch's releases, then upsert touched practice-months."""

    def __init__(self, out: str, spec: MeasureSpec):
        self.facts = os.path.join(out, "facts")
        self.measure = os.path.join(out, "measure")
        self.spec = spec

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        releases = releases_in(batch)
        touched = (releases.select("practice", month_date().alias("date"))
                   .filter(F.col("date").isNotNull()).distinct())
        merged = merge_releases(spark, self.facts, batch, releases)
        # Bounded by the calendar; literal conditions prune both tables' partitions.
        dates = [r["date"] for r in touched.select("date").distinct().collect()]
        if not dates:
            return
        facts = merged.where(in_months([{"year": d.year, "month": d.month} for d in dates]))
        keys = touched
        fresh = practice_measure(extract(facts, self.spec), self.spec)
        fresh = fresh.join(keys, [fresh["practice"].eqNullSafe(keys["practice"]),
                                  fresh["date"] == keys["date"]], "left_semi")
        if _exists(spark, self.measure):
            old = current_measure(spark, os.path.dirname(self.measure)).where(F.col("date").isin(dates))
            kept = old.join(keys, [old["practice"].eqNullSafe(keys["practice"]),
                                   old["date"] == keys["date"]], "left_anti")
            updated = kept.select(*PRACTICE_MEASURE_COLUMNS).unionByName(
                fresh.select(*PRACTICE_MEASURE_COLUMNS))
            # Computed from the table it replaces, so cut loose from its files first.
            updated = updated.checkpoint(eager=True)
        else:
            updated = fresh.select(*PRACTICE_MEASURE_COLUMNS)
        markers = spark.createDataFrame([(d, False) for d in dates], "date date, present boolean")
        updated = updated.withColumn("present", F.lit(True)).unionByName(markers, allowMissingColumns=True)
        _replace_partitions(updated, self.measure, ["date"])


def start_incremental_measure(spark: SparkSession, source: str, out: str,
                              spec: MeasureSpec = DESOGESTREL, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Start the streaming upsert from the prescribing table at source into out."""
    rows = parquet_stream(spark, source, PRESCRIBING_SCHEMA, max_files_per_trigger).withColumn(
        "source_file", F.input_file_name())
    writer = (rows.writeStream.foreachBatch(MeasureUpserter(out, spec))
              .option("checkpointLocation", os.path.join(out, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_measure(spark: SparkSession, out: str) -> DataFrame:
    """The measure table under out, without its marker rows."""
    stored = StructType([*PRACTICE_MEASURE_SCHEMA.fields, StructField("present", BooleanType())])
    return (spark.read.schema(stored).parquet(os.path.join(out, "measure")).where("present")
            .select(*PRACTICE_MEASURE_COLUMNS))


def incremental_practice_measure(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Stream the prescribing table through the upsert until caught up; return the measure table."""
    from rxpeer.workspace import output_dir
    from rxpeer.sources.tables import table_path
    out = output_dir(spark, "incremental_practice_measure", out_dir, tables_dir)
    query = start_incremental_measure(spark, table_path(tables_dir, "prescribing"), out)
    query.awaitTermination()
    return current_measure(spark, out)
