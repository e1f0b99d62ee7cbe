"""Text files read as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob) with their
    file and 1-based line number, exact and without a global sort.

    Within a file split, rows keep their file order; a line's number is its
    position in its split plus the lines of the earlier splits of its file,
    taken from one small table of per-split counts (one row per split, joined
    back; adaptive execution broadcasts it when its measured size allows).
    """
    return number_lines(spark.read.text(path))


def number_lines(text: DataFrame) -> DataFrame:
    """Number the rows of a text-source DataFrame (batch, or one micro-batch of
    a file stream) by file and line; see ``numbered_lines``."""
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits.select("file", "_start", "_first", "_offset"), ["file", "_start"])
    return numbered.select(
        "file",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
