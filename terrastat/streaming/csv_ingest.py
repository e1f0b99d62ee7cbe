"""Continuous ingestion of raw yearly CSV files as they land.

A file stream over the landing folder hands each micro-batch a set of whole
files (a file is never split across batches, so its header travels with its
lines).  Each batch is parsed exactly like the batch reader, and written to two
outputs, the typed rows and the quarantine, both partitioned by
(``source_year``, ``file_path``) with dynamic partition overwrite.

Exactly-once: the stream's checkpoint records which files each batch took;
after a stop or a crash the restarted query re-runs the uncommitted batch,
whose writes replace the same file partitions instead of adding to them, and
then continues with files it has not taken yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrastat.session import staged
from terrastat.sources import csv_lines as C
from terrastat.sources.text import number_lines

PARTITIONS = ("source_year", "file_path")


def _relative(lines: DataFrame) -> DataFrame:
    relative = F.regexp_extract(F.col("file"), r"(full_[^/]+/[^/]+)$", 1)
    return lines.select(relative.alias("file_path"), "line_no", "line")


def ingest_batch(batch: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch of whole files and replace their output partitions."""
    lines = _relative(number_lines(batch))
    parsed = staged(C.classify_lines(lines), "landed-lines")
    rejected = C.quarantined(parsed).withColumn("source_year", C.file_year("file_path"))
    for df, path in ((C.typed_rows(parsed), typed_path), (rejected, quarantine_path)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path)


def start_csv_ingest(
    spark: SparkSession,
    landing: str,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    pattern: str = "full_*/*.csv",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream over ``landing`` (files ``full_YYYY/*.csv``).

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running with ``processing_time`` triggers.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.load(f"{landing.rstrip('/')}/{pattern}").select("value", "_metadata")
    writer = stream.writeStream.foreachBatch(lambda df, _: ingest_batch(df, typed_path, quarantine_path)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed rows written by the stream, in the batch reader's column order."""
    return spark.read.parquet(typed_path).select(*C.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined lines written by the stream."""
    return spark.read.parquet(quarantine_path).select(*C.QUARANTINE_COLUMNS)
