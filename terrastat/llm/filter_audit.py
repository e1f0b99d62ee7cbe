"""How the filters of a corpus overlap, and what each of them removes in every order.

Each text filter is judged in one pass over the documents.  Copies are found by a left-semi
join of the documents with themselves, on a hash, the exact text and a smaller id.  Only texts
whose hash occurs more than once take part, and the other side of the join holds one row for
each different text, so a text that fills a third of the corpus costs no more than its rows.
The failures are then added up to one combination per document and counted: what any order
of the filters removes follows from these few counts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.staging import small_side
from terrastat.session import staged

GROUP = 10_000  # copies of one text that meet in one task
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each filter takes a text and its words, and says whether the text fails.
TextFilter = Callable[[Column, Column], Column]
TEXT_FILTERS: dict[str, TextFilter] = {
    "A": lambda text, words: F.size(words) < 200,
    "B": lambda text, words: F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
    "C": lambda text, words: (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) * 100 > F.length(text) * 3,
    "D": lambda text, words: text.rlike(r"[#$%&*|]"),
}
COPIES = "E"


def words_of(text: Column) -> Column:
    """The runs of signs that are no ASCII white space."""
    for other in "\t\n\v\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows of ``id, hash, text, ...`` whose text has a row with a smaller id."""
    repeated = staged(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    # A large group is dealt over several tasks, each with its own row of the text.
    pieces = F.expr(f"n div {GROUP} + 1")
    members = rows.join(small_side(repeated), "hash").withColumn("piece", F.pmod(F.xxhash64("id"), pieces))
    first = members.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max(pieces).alias("pieces"))
    first = first.select("hash", "text", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    m, f = members.alias("m"), first.alias("f")
    same = (F.col("m.hash") == F.col("f.hash")) & (F.col("m.piece") == F.col("f.piece")) & (F.col("m.text") == F.col("f.text"))
    return m.join(f, same & (F.col("f.first") < F.col("m.id")), "left_semi").select(*rows.columns)


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, TextFilter], id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the combination of filters that they
    fail (bit k: the k-th filter; the next bit: copies)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"))
    worded = rows.withColumn("words", words_of(F.col("text")))
    failed = sum((F.when(fails(F.col("text"), F.col("words")), 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    judged = worded.select("id", "part", "hash", failed.alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(rows).select("id", "part", "hash", F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("n"))
    combined = judged.union(copies).groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    marked = combined.join(marks, "id", "left")
    return marked.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: dict[str, TextFilter] = TEXT_FILTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """What each filter removes at each step of each order of the filters, by part of the corpus.

    ``filters`` names text filters by one letter; the filter for copies, ``E``, joins them.
    ``labels`` has ``doc_id, quality, toxic``.  Per ``part, filter_order, step``: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed, with
    that label), and ``shapley``: what its filter removes, added up over all orders.

    A null text counts as empty, a null part as an empty name.  Rows with a null id are no
    copies of others; rows that repeat id and text are judged alike, and count each.  An empty
    table gives an empty result, and other columns are ignored.
    """
    bits = {name: 1 << k for k, name in enumerate([*filters, COPIES])}
    steps = ", ".join(
        f"struct('{''.join(order)}' AS filter_order, {k + 1} AS step, {bits[name]} AS own, {sum(bits[b] for b in order[:k])} AS before)"
        for order in permutations(bits)
        for k, name in enumerate(order)
    )
    counts = staged(failure_counts(docs, labels, filters, id_col, text_col, part_col), "failures")
    each = counts.select("*", F.expr(f"inline(array({steps}))"))
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = fails & ~earlier

    def total(of: Column, where: Column) -> Column:
        return F.sum(F.when(where, of).otherwise(0)).cast("long")

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * F.expr(f"{factorial(len(bits))} div greatest(bit_count(failed), 1)")
    return each.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~fails & ~earlier).alias("kept"),
        total(F.col("n"), removed).alias("removed"),
        total(F.col("n"), fails & earlier).alias("redundant"),
        total(F.col("n"), F.col("failed") == F.col("own")).alias("unique_fails"),
        total(F.col("good"), removed).alias("good_lost"),
        total(F.col("toxic"), removed).alias("toxic_lost"),
        total(share, fails).alias("shapley"),
    )
