"""Reading raw deliveries straight from a file system prefix.

Any Hadoop file system URI works (``hdfs://``, ``s3a://``, ``file:``). Every
file under the prefix is read, nested folders included (song files sit three
folders deep, log files under year and month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import DEFAULT_BROADCAST_BYTES, estimated_bytes
from starmart.session import materialize


def read_log_files(spark: SparkSession, prefix: str,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row per text line of every log file under ``prefix``:
    (file_path, line_no from 1, modified_at, line). Blank lines are skipped
    but keep their numbers.

    Files are read line by line and split like any text input, so one very
    large file is read by many tasks. A line's number is the number of lines
    in the file's earlier splits plus its position in its own split: each
    split is counted once, when this function is called, and the file scan is
    deterministic, so both passes agree. The counts (one row per split) are
    stored and measured: up to ``broadcast_bytes`` they are broadcast, beyond
    that the lines are joined to them by a shuffle.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(prefix)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("modified_at"),
                   F.col("value").alias("line"),
                   (F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos")))
    splits = raw.groupBy("file_path", "_block").agg(F.min("_pos").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialize(splits.select(
        "file_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    _, size = estimated_bytes(offsets)
    how = "broadcast" if size <= broadcast_bytes else "shuffle_merge"
    numbered = raw.join(offsets.hint(how), ["file_path", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return (numbered.filter(F.col("line") != "")
            .select("file_path", line_no.alias("line_no"), "modified_at", "line"))


def read_song_files(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per song file under ``prefix``: (file_path, modified_at, body)."""
    return (spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("body")))


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix`` with its size and modification time.

    Only file metadata is read; the file contents are never loaded.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(prefix)
            .select(F.col("path"), F.col("length").alias("byte_size"),
                    F.col("modificationTime").alias("modified_at")))
