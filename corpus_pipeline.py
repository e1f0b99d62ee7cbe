"""From raw documents to training tokens.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, works on all
documents that the step before it kept, and returns those that it keeps with all their
columns; the last returns their tokens.  ``run`` stores the result of each step in the
shared checkpoint folder, so a lost executor costs no more than a part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import bpe, decontamination, exact_dedup, near_dedup, queries, toxicity
from terrastat.session import staged
from terrastat.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not find toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each different text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80 hundredths."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens``, and whether the tokens give the text back."""
    coded = bpe.encode_documents(docs, queries.tokenizer_file())
    return coded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "restored")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents stored in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
