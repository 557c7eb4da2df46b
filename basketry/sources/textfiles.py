"""Folders of text files: numbered reads and ordered writes.

Reading: every line gets its dense 0-based place in file order (files by
path, lines in file order) and its line number within its file.  Lines end
only at a line feed.  Spark reads each file split in order, so
``monotonically_increasing_id`` is contiguous inside a split; a small table
of per-split counts (one row per split) gives every split its offset, and a
broadcast join of that table numbers the lines.  No single task sees more
than one split of data.

Writing: lines are range-partitioned and sorted by their position, so part
files in name order hold the lines in position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``position, file_path, line_no, line`` plus any partition columns of the folder."""
    raw = spark.read.option("lineSep", "\n").text(path)
    extra = [c for c in raw.columns if c != "value"]
    lines = raw.select(
        F.col("value").alias("line"),
        *extra,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = lines.groupBy("file_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before_all = Window.orderBy("file_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before_in_file = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before_all), F.lit(0)).alias("_base"),
        F.coalesce(F.sum("_n").over(before_in_file), F.lit(0)).alias("_file_base"),
    )
    inside = F.col("_mid") - F.col("_first")
    return (
        lines.join(F.broadcast(offsets), ["file_path", "_block"])
        .select(
            (F.col("_base") + inside).cast("bigint").alias("position"),
            "file_path",
            (F.col("_file_base") + inside).cast("bigint").alias("line_no"),
            "line",
            *extra,
        )
    )


def write_ordered_lines(lines: DataFrame, path: str, position: str = "position", line: str = "line") -> None:
    """Write ``line`` as text part files in ``position`` order, replacing ``path`` whole."""
    lines.repartitionByRange(position).sortWithinPartitions(position).select(line).write.mode(
        "overwrite"
    ).option("lineSep", "\n").text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``position, line`` of a folder written by :func:`write_ordered_lines`."""
    return read_numbered_lines(spark, path).select("position", "line")
