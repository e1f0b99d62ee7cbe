"""Exact duplicates: texts that are equal once runs of white space count as one space.

Rows are grouped by a 128-bit hash of the normalised text together with the text itself,
so two texts that share a hash are still told apart byte by byte.  The grouping combines
copies before the shuffle: a text that makes up a third of the corpus reaches the shuffle
once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for other in "\t\n\v\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_of: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts and ``kept`` marks the rows that have
    it.  Rows that repeat both id and text share that verdict.  Null ids come last: a null
    is the kept id only where no row of the group has one.  An empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm")).withColumn("key", hash_of(F.col("norm")))
    groups = (
        rows.groupBy("key", "norm")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", "key", F.sha2("norm", 256).alias("text_sha256"))
    return members.join(groups, ["key", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one whole row for each different text: the one with the smallest id.

    All columns stay.  Of rows that repeat both id and text, one stays; a row with a null
    id stays only where its text has no other.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        F.struct(docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id")).alias("rank"),
        normalised(docs[text_col]).alias("norm"),
    )
    kept = rows.groupBy(content_hash(F.col("norm")).alias("key"), "norm").agg(F.min_by("doc", "rank").alias("doc"))
    return kept.select("doc.*")
