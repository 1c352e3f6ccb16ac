"""Keeping a cleaned prescribing facts table current as releases arrive.

Three jobs maintain them. merge_releases adds new releases to a table of the latest
revision of every practice-month, partitioned by year and month; refresh_facts
brings such a table in line with facts that hold every release; write_by_month
keeps the dated facts in a table partitioned by month date, with a separate
quarantine for rows that have no valid month. All replace only the
partitions an input changes, with dynamic partition overwrite, and all are
idempotent: feeding the same input again changes nothing.

For merge_releases, a practice-month's release may arrive in several files. Each file, a delivery,
is known by a fingerprint of all its rows that is stored with them: the same file
again replaces itself, and another file's rows of the same release are added.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxpeer.functions.dates import valid_month
from rxpeer.operators.extract import with_month_date
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.operators.revisions import RELEASE, latest_revision
from rxpeer.plans.ingest_jobs import _exists, _replace_partitions
from rxpeer.workspace import output_dir, reused
from rxpeer.schemas import PRESCRIBING_COLUMNS, PRESCRIBING_SCHEMA
from rxpeer.sources import tables
from rxpeer.sources.reports import write_table


STORED_COLUMNS = [*PRESCRIBING_COLUMNS, "delivery"]
STORED_SCHEMA = StructType([*PRESCRIBING_SCHEMA.fields, StructField("delivery", StringType())])


def _fingerprint(columns) -> list:
    # Equal for equal rows in any order, repeats included.
    row = F.xxhash64(*columns)
    return [F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("mixed"),
            F.sum(row.cast("decimal(38,0)")).alias("summed")]


def _delivery_keys(incoming: DataFrame) -> list[str]:
    return ["source_file"] if "source_file" in incoming.columns else [*RELEASE]


def _deliveries(incoming: DataFrame) -> DataFrame:
    """The deliveries that the input consists of: a fingerprint of each whole file.

    Files that differ are deliveries of their own, also where they hold equal rows of a release.
    Without source_file, what the input holds of a practice-month's release stands for the file.
    """
    keys = _delivery_keys(incoming)
    pieces = incoming.groupBy(*keys).agg(*_fingerprint(PRESCRIBING_COLUMNS)).select(
        *keys, F.concat_ws(":", "rows", "mixed", "summed").alias("delivery"))
    if keys == ["source_file"]:  # the same file under several names counts once
        pieces = pieces.groupBy("delivery").agg(F.min("source_file").alias("source_file"))
    return reused(pieces)


def _delivered(incoming: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Adds each row's delivery."""
    keys = _delivery_keys(incoming)
    pieces = bounded_broadcast(deliveries.select(*(F.col(c).alias(f"_{c}") for c in keys), "delivery"))
    return incoming.join(pieces, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]).select(*STORED_COLUMNS)


def releases_in(rows: DataFrame) -> DataFrame:
    """The practice-months' releases that rows belong to, kept for several uses."""
    return reused(rows.select(*RELEASE).distinct())


def in_months(months: list) -> Column:
    """Condition on the partition columns for a list of (year, month), nulls included."""
    return reduce(Column.__or__, (
        F.col("year").eqNullSafe(F.lit(r["year"])) & F.col("month").eqNullSafe(F.lit(r["month"]))
        for r in months), F.lit(False))


def merge_releases(spark: SparkSession, facts_path: str, incoming: DataFrame,
                   releases: DataFrame | None = None) -> DataFrame:
    """Merge new release rows into the facts table, replacing the practice-months they revise.

    Rows may carry their source_file, and each file is one delivery; without it, what
    the input holds of a practice-month's release is one. A delivery merged before
    replaces itself, and further parts of a release are added to it. Only the months that the input touches are read;
    their list is bounded by the calendar. The merged partitions are
    checkpointed before they replace the table's, since they are computed
    from the table itself.

    The input is read for its deliveries, for its releases unless the caller has
    them from releases_in, and for the rows to write.
    """
    releases = releases_in(incoming) if releases is None else releases
    deliveries = _deliveries(incoming)
    incoming = _delivered(incoming, deliveries)
    if _exists(spark, facts_path):
        months = releases.select("year", "month").distinct().collect()
        stored = spark.read.schema(STORED_SCHEMA).parquet(facts_path).where(in_months(months))
        again = bounded_broadcast(deliveries.select("delivery").distinct())
        stored = stored.join(again, "delivery", "left_anti")
        # Computed from the partitions it replaces, so cut loose from their files first.
        merged = latest_revision(stored.unionByName(incoming), STORED_COLUMNS,
                                 releases.unionByName(releases_in(stored))).checkpoint(eager=True)
    else:
        merged = latest_revision(incoming, STORED_COLUMNS, releases)
    _replace_partitions(merged, facts_path, ["year", "month"])
    return spark.read.schema(PRESCRIBING_SCHEMA).parquet(facts_path).select(*PRESCRIBING_COLUMNS)


def _changed(current: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of current in partitions whose content differs from what the table holds."""
    new, old = (x.groupBy(*keys).agg(*_fingerprint(PRESCRIBING_COLUMNS)) for x in (current, held))
    figures = ["rows", "mixed", "summed"]
    same = [new[c].eqNullSafe(old[c]) for c in [*keys, *figures]]
    # Read from the table that is about to be overwritten, so checkpointed first. The
    # list is bounded by the calendar.
    due = new.join(old, same, "left_anti").select(*(F.col(k).alias(f"_{k}") for k in keys)).checkpoint(eager=True)
    return current.join(F.broadcast(due), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


def refresh_facts(spark: SparkSession, facts_path: str, facts: DataFrame) -> DataFrame:
    """Bring the facts table in line with facts, which hold every release of their months.

    A month is written when its latest revision differs from what the table holds, so
    new releases, further rows of a known release and withdrawn rows all arrive, and the same
    facts again change nothing. Months that facts lack stay as they are.
    """
    current = latest_revision(facts)
    if _exists(spark, facts_path):
        held = spark.read.schema(PRESCRIBING_SCHEMA).parquet(facts_path)
        current = _changed(current, held, ["year", "month"])
    _replace_partitions(current, facts_path, ["year", "month"])
    return spark.read.schema(PRESCRIBING_SCHEMA).parquet(facts_path).select(*PRESCRIBING_COLUMNS)


def write_by_month(spark: SparkSession, facts: DataFrame, out: str) -> DataFrame:
    """Write the latest revision of facts partitioned by month, replacing only republished months.

    facts are prescribing rows of every release. A month is written when its
    latest revision differs from what the table holds for it (or the table
    lacks it), whatever the publication times. Rows without a valid month go, latest revision only, to
    <out>/quarantine. Validity depends on year and month alone, which are part
    of the practice-month key, so the two sides are revised separately and
    each fact row goes through one revision. Returns one summary row per month of the written table.
    """
    table_path = os.path.join(out, "facts_by_month")
    write_table(latest_revision(facts.filter(~valid_month())), os.path.join(out, "quarantine"))
    valid = with_month_date(latest_revision(facts.filter(valid_month())))
    if _exists(spark, table_path):
        valid = _changed(valid, spark.read.parquet(table_path), ["date"])
    _replace_partitions(valid, table_path, ["date"])
    written = spark.read.parquet(table_path)
    return written.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("practice").alias("practices"),
        F.sum("total_items").alias("total_items"),
        F.sum("actual_cost").cast("decimal(28,2)").alias("actual_cost"),
        F.max("published_at").alias("published_at"))


def facts_by_month_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest-revision facts written as a month-partitioned table; returns a summary per month."""
    out = output_dir(spark, "facts_by_month_write", out_dir, tables_dir)
    return write_by_month(spark, tables.prescribing(spark, tables_dir), out)


def prescribing_latest_revision(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Each practice-month's rows from its latest release, kept in a facts table."""
    out = output_dir(spark, "prescribing_latest_revision", out_dir, tables_dir)
    return refresh_facts(spark, os.path.join(out, "facts"), tables.prescribing(spark, tables_dir))
