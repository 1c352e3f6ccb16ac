"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("prescribing", "practices", "release_lines", "register_lines", "measure_prefixes",
          "list_sizes")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: `<tables_dir>/<name>.parquet` (a file or a folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one Parquet table; columns and filters are pruned by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def prescribing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prescribing")


def practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "practices")


def release_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "release_lines")


def register_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_lines")


def measure_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measure_prefixes")


def list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_sizes")
