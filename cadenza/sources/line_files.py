"""Delivered text files, one row per line, written to and read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import measured


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's earliest delivery."""
    first = measured(lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at")), "first-deliveries")
    return lines.join(first, ["file_name", "delivered_at"], "left_semi")


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write every ``file_name`` of ``lines`` as one UTF-8 text file below ``path``.

    Lines stand in order of line_no, each followed by a line feed.  A file lies in a
    folder named after it.
    """
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(path))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the text files below ``path``: file_name, line_no, delivered_at, line.

    ``file_name`` is the file's full path and ``delivered_at`` the time it was written.
    Only a line feed ends a line, so a carriage return stays part of it.

    Spark reads a large file in several pieces and numbers no lines.  The lines are
    therefore written once with their place in their piece, and each piece then starts
    counting where the pieces before it end.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    placed = measured(raw.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), "lines")
    pieces = placed.groupBy("file_name", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = measured(pieces.select("file_name", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "pieces")
    return placed.join(starts, ["file_name", "piece"]).select(
        "file_name", (F.col("at") + F.col("shift")).alias("line_no"), "delivered_at", "line")
