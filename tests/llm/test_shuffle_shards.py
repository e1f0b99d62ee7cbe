from collections import defaultdict

from pyspark.sql import functions as F

from terrastat.llm.shuffle_shards import write_shuffled_shards


def placed(docs, folder, name, **options):
    return [(r.shard, r.slot, r.doc.doc_id, r.doc.text) for r in write_shuffled_shards(docs, f"{folder}/{name}", **options).collect()]


def test_shards_are_even_and_whole(spark, tmp_path):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), F.col("id").cast("int") % 50).alias("text"))
    rows = placed(docs, tmp_path, "a", shards=8, bucket_bytes=4000)
    slots = defaultdict(list)
    for shard, slot, *_ in rows:
        slots[shard].append(slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(r[2] for r in rows) == list(range(1003))
    order = [r[2] for r in sorted(rows)]
    assert order != sorted(order)
    # The order depends on the rows and the seed, not on how they arrive.
    assert sorted(placed(docs.repartition(7), tmp_path, "b", shards=8, bucket_bytes=4000)) == sorted(rows)
    assert sorted(placed(docs, tmp_path, "c", shards=8, bucket_bytes=4000, seed=8)) != sorted(rows)


def test_odd_rows(odd_docs, tmp_path):
    rows = placed(odd_docs, tmp_path, "odd", shards=3)
    assert sorted(map(str, (r[2] for r in rows))) == sorted(map(str, (r.doc_id for r in odd_docs.collect())))


def test_no_rows(no_docs, tmp_path):
    assert placed(no_docs, tmp_path, "none") == []
