"""Raw text files (release CSVs, register snapshots) as (file_name, line_no, line) rows.

The rows are what the line parsers take, so files on disk load exactly like the
line tables. Files are read by Spark's text source, which splits a large file
into blocks read by different tasks; line numbers are worked out without
bringing a file into one task or shuffling its lines:

- within a task, monotonically_increasing_id numbers rows consecutively in
  read order, and a block's lines are read in order, so a line's position in
  its block is its id less the smallest id of that block;
- one row per (file, block) with its line count, a table bounded by the number
  of blocks, gives each block the count of lines before it in its file.

Line separators are those of the text source: a line ending in a carriage
return and line feed is read without the carriage return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpeer.operators.joins import bounded_broadcast
from rxpeer.workspace import reused


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at path (a file, a folder or a glob).

    file_name is the file's base name and line_no counts from 1 within it.
    """
    return number_lines(spark.read.text(path).select(*scan_columns()))


def scan_columns() -> list:
    """The columns of a text scan that number_lines needs: file, block and the line's text."""
    return [F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line")]


def number_lines(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from a text scan's (file_name, block_start, line) rows.

    raw must be a static scan of whole files, such as a streaming micro-batch
    of a text file source, which never splits a file across batches.
    """
    raw = raw.select("file_name", "block_start", F.monotonically_increasing_id().alias("row_id"),
                     "line")
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("block_lines"))
    earlier = (Window.partitionBy("file_name").orderBy("block_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(
        "file_name", "block_start", "first_id",
        F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)).alias("lines_before"))
    # The block table is computed once, from the same scan the lines come from.
    blocks = bounded_broadcast(reused(blocks))
    lines = raw.join(blocks, ["file_name", "block_start"])
    line_no = F.col("row_id") - F.col("first_id") + F.col("lines_before") + F.lit(1)
    return lines.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
