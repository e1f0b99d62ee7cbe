"""Stored transfer tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_years(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by ``source_year``; one without rows is an empty table."""
    table = spark.read.schema(schema).parquet(path)
    return table.select([f.split()[0] for f in schema.split(", ")])


def read_transfers(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read a stored transfer table, optionally keeping only some file years.

    The year filter is a plain predicate on ``source_year``, so it reaches the
    parquet scan (and prunes partitions of a table partitioned by year).
    """
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("source_year").isin([int(y) for y in years]))
    return df
