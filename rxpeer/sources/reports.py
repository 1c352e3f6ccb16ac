"""Sinks: Parquet tables and headed CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write df as Parquet at path, replacing what a previous run wrote there.

    A partitioned write is rebalanced on its partition columns first, so each
    partition value gets files of the advisory size rather than one small file
    per writing task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write df as a table and return a scan of what was written.

    Reading the written table back cuts the lineage: later steps that reuse
    it start from storage instead of recomputing the plan, and survive the
    loss of the executors that computed it.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a headed CSV report, `NA` for missing values, replacing an earlier one.

    Sorted input keeps its order: Spark writes each sorted range to its own
    part file, numbered in order.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("nullValue", "NA").option("emptyValue", "")
     .option("escape", '"')
     # Text is written verbatim: names may end in a space.
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report written by write_csv_report with its schema."""
    return (spark.read.option("header", True).option("nullValue", "NA")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))
