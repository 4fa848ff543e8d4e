"""Text files as rows: every line with its file and its number, however large the files are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.operators.frames import bounded_broadcast
from flowsentry.sources.sinks import written


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the text files under `path`: file_path (as Spark names the file), line_no from 1, line.

    Only a line feed ends a line; nothing is trimmed, and blank lines count. Spark reads a large file in
    splits that begin anywhere, so a task doesn't know how many lines stand before its own. The lines are
    therefore stored once, in the order of their split. The lines of each split are then counted, and the
    counts of the splits before it are added. Only these counts, one row per split, meet in one place.
    """
    files = spark.read.text(path, lineSep="\n")
    lines = written(spark, files.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "lines")
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")
    starts = written(spark, splits.select("file_path", "split", shift.alias("shift")), "line-splits")
    return lines.join(bounded_broadcast(starts), ["file_path", "split"]).select(
        "file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")
