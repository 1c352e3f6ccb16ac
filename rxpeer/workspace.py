"""Where jobs write their outputs.

Jobs that write tables take an output folder. When none is given they use a
subfolder of the session's checkpoint folder (`spark.checkpoint.dir`), which
on a cluster names shared storage that every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no output folder given and spark.checkpoint.dir is not set; "
            "pass out_dir or set spark.checkpoint.dir to shared storage")
    return root


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None,
               tables_dir: str | None = None) -> str:
    """Output folder of one job.

    out_dir when given; otherwise <checkpoint dir>/rxpeer/<job>/<input key>,
    where the key is a digest of the input folder, so that reruns over the
    same input replace their own outputs and different inputs never mix.
    """
    if out_dir:
        return out_dir
    key = hashlib.sha1(os.path.abspath(tables_dir or "").encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "rxpeer", job, key)


def reused(df):
    """Materialise a DataFrame that several branches of one query read.

    Spark reuses a shuffle only between identical sub-plans; branches that
    prune different columns from the same practice-month table would each
    re-read and re-aggregate the facts. A reliable checkpoint in the
    session's checkpoint folder computes it once and cuts the lineage, so
    the branches also survive the loss of the executors that computed it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each step as soon as the step ends.

    Otherwise they stay until the session happens to collect its garbage, and a job
    of many steps fills the disk with the files of all. Each step made inside should
    be run once and kept by `reused`.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
