"""Streaming file sources over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of new Parquet files under path.

    A folder is watched for new files; a single file is read by watching its
    folder with a file-name filter. Each file is read whole in one micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)
