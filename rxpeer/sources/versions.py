"""Tables that are replaced as a whole and never half-written.

Each version of a table is a folder of its own under the table's path. A version
counts once Spark has marked it as complete, so a write that dies leaves the version
before it in force, and readers never see a table while it is being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(number, complete) of the versions under path."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [f.getPath() for f in fs.listStatus(root) if f.getPath().getName().startswith("version=")]
    return [(int(f.getName().split("=")[1]), fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))
            for f in folders]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at path, or None if there is none."""
    complete = [number for number, done in _versions(spark, path) if done]
    return spark.read.parquet(f"{path}/version={max(complete)}") if complete else None


def write_next(df: DataFrame, path: str) -> None:
    """Writes df as the next version of the table at path.

    df may be computed from the current version, which stays as it is. Earlier
    versions are kept.
    """
    number = max((n for n, _ in _versions(df.sparkSession, path)), default=0) + 1
    df.write.parquet(f"{path}/version={number}")
