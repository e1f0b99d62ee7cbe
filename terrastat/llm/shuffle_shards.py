"""Seeded global shuffle of a corpus into training shards of equal row counts.

Two passes, neither of which needs more memory than one bucket:

1. every record is scattered into one of many memory-sized buckets by a seeded hash;
2. each bucket is put in random order by a Fisher-Yates shuffle and written.

The buckets, one after another, form a random order of the whole corpus; cut into equal
lengths it gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus one for the record's end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int = 8,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in random order below ``path`` and return the written table.

    The table is partitioned by ``shard`` (0 to ``shards - 1``) and has the columns ``doc``
    (a struct with the columns of ``docs``) and ``slot``, the record's place in its shard
    (0, 1, ... without gaps).  The same rows, seed and bucket size give the same order.
    The hash covers every column, so neither a repeated id nor a repeated text fills a
    bucket.  Null ids and texts are ordinary values; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    size, rows = docs.agg(F.coalesce(F.sum(record_size(F.col(text_col))), F.lit(0)), F.count("*")).first()
    buckets = -(-size // bucket_bytes) or 1
    columns = [docs[f"`{c}`"] for c in docs.columns]
    placed = docs.select(F.xxhash64(F.lit(seed), *columns).alias("hash"), F.struct(*columns).alias("doc")).withColumn(
        "bucket", F.pmod("hash", F.lit(buckets))
    )

    # Where each bucket starts in the global order: a row for each bucket, not each record.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def fisher_yates(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(np.argsort(bucket["hash"].to_numpy(), kind="stable"))  # whatever order the rows arrive in
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(bucket.num_rows)
        position = pa.array(np.arange(bucket.num_rows) + (bucket["start"][0].as_py()))
        return pa.table({"doc": bucket["doc"].take(pa.array(order)), "position": position})

    shuffled = (
        placed.join(starts, "bucket")
        .groupBy("bucket")
        .applyInArrow(fisher_yates, placed.select("doc").schema.add("position", "long"))
        .withColumn("shard", F.expr(f"cast(position * {shards} div {rows or 1} as int)"))
        # Shard s holds the positions from ceil(s * rows / shards) on.
        .withColumn("slot", F.expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}"))
    )
    shuffled.select("doc", "slot", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema("doc struct<{}>, slot long, shard int".format(", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema))).parquet(path)
