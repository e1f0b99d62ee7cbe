"""Drop lines that recur across documents, with DataFrame operations only.

Lines are sorted into a tree of fixed depth: first by their number of tokens, then by their
leading tokens, with numbers already masked.  A line's template is the seven tenths of its
tokens that most lines of the leaf have at the same place; the others are variable fields.
A template that occurs in enough documents is boilerplate: its lines stay in the first
document and go from the others.

Lines of fewer than eight tokens say too little to tell a field from content.  They are
compared whole, with numbers masked, and must recur in more documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.staging import small_side
from terrastat.session import staged

DEPTH = 4  # leading tokens that lead to a leaf
FIXED_TENTHS = 7  # tenths of a line's tokens that its template fixes
SHORT_TOKENS = 8  # shorter lines have no variable fields
FIELD = "<*>"


def masked_lines(text: Column) -> Column:
    """The lines of ``text`` without outer spaces, each token that holds a digit masked."""
    plain = F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    trimmed = F.transform(F.split(plain, "\n"), F.btrim)
    return F.transform(trimmed, lambda line: F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", FIELD)).otherwise(line))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: its document, place, masked text and leaf of the tree."""
    lines = docs.select("id", "key", F.posexplode(masked_lines(F.col("text"))).alias("place", "line")).where("line <> ''")
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("tokens", tokens).withColumn("leaf", F.xxhash64("tokens", F.substring_index("line", " ", DEPTH)))


def _templates(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``leaf, exact, template`` for the different lines that share enough tokens with others."""
    long = F.col("tokens") >= SHORT_TOKENS
    crowded = keys.where(long).groupBy("leaf").agg(F.min("exact").alias("least"), F.max("exact").alias("most")).where("least <> most").select("leaf")
    crowded = staged(crowded, "leaves")
    different = lines.where(long).join(small_side(crowded), "leaf", "left_semi").select("leaf", "tokens", F.xxhash64("line").alias("exact"), "line").distinct()
    tokens = different.select("leaf", "tokens", "exact", F.posexplode(F.split("line", " ")).alias("at", "token"))
    tokens = staged(tokens.select("leaf", "tokens", "exact", "at", F.xxhash64("at", "token").alias("token")), "tokens")
    shared = tokens.groupBy("leaf", "token").agg(F.count("*").alias("n")).where("n > 1")
    needed = F.ceil(F.col("tokens") * FIXED_TENTHS / 10)
    commonest = Window.partitionBy("leaf", "exact", "tokens").orderBy(F.desc("n"), "at")
    fixed = tokens.join(shared, ["leaf", "token"]).withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") <= needed)
    # The hashes of the fixed tokens and their places, added up, do not depend on order.
    shaped = fixed.groupBy("leaf", "exact", "tokens").agg(F.count("*").alias("n"), F.sum(F.col("token").cast("decimal(20,0)")).alias("shape"))
    return shaped.where(F.col("n") == needed).select("leaf", "exact", F.xxhash64("leaf", "shape").alias("template"))


def drop_recurring_lines(
    docs: DataFrame, least_documents: int = 2, least_documents_short: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, text_col, n_lines, n_dropped`` for every row, with recurring lines dropped.

    A template recurs when at least ``least_documents`` different documents have it, or
    ``least_documents_short`` for lines of fewer than eight tokens.  Its lines stay in the
    document with the smallest id.  Blank lines stay.  Rows that repeat
    id and text count as one document and get the same result.  Rows with a null id or text
    come back unchanged, with no dropped lines.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    lines = _lines(texts.where("id is not null and text is not null"))
    keys = staged(lines.select("id", "key", "place", "tokens", "leaf", F.xxhash64("line").alias("exact")), "lines")

    placed = keys.join(_templates(lines, keys), ["leaf", "exact"], "left").select(
        "id", "key", "place", "tokens", F.coalesce("template", "exact").alias("template")
    )
    placed = staged(placed, "placed")
    needed = F.when(F.col("tokens") < SHORT_TOKENS, least_documents_short).otherwise(least_documents)
    recurring = (
        placed.select("template", "tokens", "id", "key").distinct()
        .groupBy("template", "tokens").agg(F.count("*").alias("documents"), F.min(F.struct("id", "key")).alias("first"))
        .where(F.col("documents") >= needed).select("template", "tokens", F.col("first.key").alias("first"))
    )
    dropped = (
        placed.join(small_side(staged(recurring, "recurring")), ["template", "tokens"]).where("key <> first")
        .groupBy("key").agg(F.collect_set("place").alias("places"))  # at most one document's lines
    )
    split = F.split("text", "\n")
    kept = F.filter(split, lambda line, place: ~F.array_contains(F.col("places"), place))
    return texts.join(dropped, "key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_col),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("n_dropped"),
    )
