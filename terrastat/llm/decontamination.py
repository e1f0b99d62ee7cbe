"""Find benchmark items inside documents, with DataFrame operations only.

1. A window that holds most of an item holds at least one of the item's anchors: enough of
   its five-word shingles that a match cannot miss them all.  Where an anchor occurs in a
   document, a window as long as the item is laid over the text.
2. The window's words give a 64-bit SimHash of four blocks.  Two fingerprints within 15 bits
   differ by at most 3 bits in one of the blocks.  The items' blocks are listed with all
   values that near, so an equi-join on blocks finds every item of the window's length
   within the radius.  An item whose own anchor led to the window is a candidate at any
   distance.
3. Each candidate is verified once and exactly: by the weight of the item's shingles that the
   window holds, where shingles that several items share weigh less.

The words of an item with fewer than five are one shingle, so it is found where all of them
stand in a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.staging import small_side
from terrastat.session import staged

SHINGLE_WORDS = 5
RADIUS = 15  # bits
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
BLOCK_RADIUS = RADIUS // BLOCKS


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``n`` words, in order."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def _own_shingles(words: Column) -> Column:
    """The shingles of an item or window; fewer than five words are one shingle."""
    return reduce(lambda longer, n: F.when(F.size(words) == n, shingles_of(words, n)).otherwise(longer), range(1, SHINGLE_WORDS), shingles_of(words))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: each bit has the value that most ``hashes`` have there."""

    def bit(at: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, at).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _block(fingerprint: Column, number: Column) -> Column:
    return F.call_function("shiftrightunsigned", fingerprint, number * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def near_items(prints: DataFrame, items: DataFrame) -> DataFrame:
    """``length, print, key`` once for each item of a window's length within the radius.

    ``prints`` has ``length, print``, each pair once; ``items`` has ``length, item_print, key``.
    """
    numbers = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    changes = F.lit([change for change in range(1 << BLOCK_BITS) if change.bit_count() <= BLOCK_RADIUS])
    sought = prints.select("length", "print", F.explode(numbers).alias("block")).withColumn("value", _block(F.col("print"), F.col("block")))
    listed = (
        items.join(small_side(prints.select("length").distinct()), "length", "left_semi")
        .select("length", "item_print", "key", F.explode(numbers).alias("block"))
        .select("*", F.explode(changes).alias("change"))
        .select("length", "item_print", "key", "block", _block(F.col("item_print"), F.col("block")).bitwiseXOR(F.col("change")).alias("value"))
    )
    difference = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that meets in several blocks counts in the first of them.
    earlier = F.exists(numbers, lambda b: (b < F.col("block")) & (F.bit_count(_block(difference, b)) <= BLOCK_RADIUS))
    return listed.join(small_side(sought), ["length", "block", "value"]).where((F.bit_count(difference) <= RADIUS) & ~earlier).select("length", "print", "key")


def _item_tables(benchmark: DataFrame, similarity: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The items with their weighted shingles and fingerprint, and the anchors."""
    items = (
        benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("item_words")).distinct()
        .where(F.size("item_words") > 0)
        .withColumn("key", F.xxhash64("item", "item_words"))
    )
    placed = items.select("key", F.size("item_words").alias("length"), F.posexplode(_own_shingles(F.col("item_words"))).alias("offset", "shingle"))
    own = placed.groupBy("key", "length", "shingle").agg(F.min("offset").alias("offset"))
    common = own.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = own.join(common, "shingle")
    # Rare shingles first, until a window without any of them must fall short.
    by_rarity = Window.partitionBy("key").orderBy(F.desc("weight"), "shingle")
    anchors = (
        weighted.withColumn("before", F.coalesce(F.sum("weight").over(by_rarity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("key")))
        .where(F.col("before") <= (1 - similarity) * F.col("total") + 1e-9)
        .select("shingle", "offset", "length", "key")
    )
    shingles = weighted.groupBy("key").agg(F.collect_list(F.struct("shingle", "weight")).alias("item_shingles"), F.sum("weight").alias("item_weight"))
    known = (
        items.join(shingles, "key").select("*", F.transform("item_words", lambda w: F.xxhash64(w)).alias("hashes"))
        .select("key", "item", F.size("item_words").alias("length"), "item_shingles", "item_weight", simhash(F.col("hashes")).alias("item_print"))
    )
    return staged(known, "items"), staged(anchors, "anchors")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    beyond_radius: bool = True,
) -> DataFrame:
    """``id_col, item_id_col, first_word, n_words, similarity`` for each item in a document.

    ``similarity`` is the share of the item's shingle weight that the best window holds; of
    equal windows the first is given, counted in words from 0.  Case, punctuation and line
    breaks do not matter.  Items without words, null texts and documents with a null id have
    no matches; rows that repeat an id count as one document.  Other columns are ignored.
    Without ``beyond_radius`` only items with a near fingerprint are candidates, which is
    quicker but misses some that just reach the similarity.
    """
    items, anchors = _item_tables(benchmark, similarity, item_id_col, item_text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    worded = texts.select("id", words_of(F.col("text")).alias("words"))
    # Runs of fewer than five words are only looked up if an item is that short.
    sizes = [r.n for r in anchors.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()] or [SHINGLE_WORDS]
    positions = reduce(DataFrame.union, [worded.select("id", F.posexplode(shingles_of(F.col("words"), n)).alias("position", "shingle")) for n in sizes])
    windows = (
        positions.join(small_side(anchors), "shingle")
        .select("id", F.greatest(F.col("position") - F.col("offset"), F.lit(0)).alias("start"), "length", "key")
        .groupBy("id", "start", "length").agg(F.collect_set("key").alias("anchored"))  # at most all items
    )
    windows = staged(windows, "windows")

    # Only documents with windows are read again.
    touched = staged(windows.select("id").distinct(), "touched")
    again = texts.join(small_side(touched), "id", "left_semi").select("id", words_of(F.col("text")).alias("words"))
    cut = (
        windows.join(again, "id")
        .select("id", "start", "length", "anchored", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
        .select("*", F.transform("window", lambda w: F.xxhash64(w)).alias("hashes"))
        .select("id", "start", "length", "anchored", _own_shingles(F.col("window")).alias("own"), simhash(F.col("hashes")).alias("print"))
    )
    cut = staged(cut, "cuts")
    near = near_items(staged(cut.select("length", "print").distinct(), "prints"), items)
    near = near.groupBy("length", "print").agg(F.collect_set("key").alias("near"))  # at most all items
    keys = F.coalesce("near", F.array().cast("array<bigint>"))
    candidates = cut.join(near, ["length", "print"], "left").select(
        "id", "start", "own", F.explode(F.array_union("anchored", keys) if beyond_radius else keys).alias("key")
    )
    held = F.aggregate(
        F.filter("item_shingles", lambda s: F.array_contains(F.col("own"), s["shingle"])), F.lit(0.0), lambda total, s: total + s["weight"]
    )
    verified = (
        candidates.join(items, "key").select("id", "item", "start", "length", (held / F.col("item_weight")).alias("similarity"))
        .where(F.col("similarity") >= similarity - 1e-9)
    )
    best = verified.groupBy("id", "item").agg(F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start"))).alias("w"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("w.start").alias("first_word"), F.col("w.length").alias("n_words"), "w.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all columns, less the documents that hold a benchmark item."""
    found = benchmark_matches(docs, benchmark, similarity, id_col, text_col).select(id_col).distinct()
    return docs.join(small_side(staged(found, "contaminated")), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
