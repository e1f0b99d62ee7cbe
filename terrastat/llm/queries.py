"""The operators of this package over stored tables; each function takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import bpe, decontamination, exact_dedup, filter_audit, language_id, line_dedup, near_dedup, secrets, sentence_pieces, shuffle_shards, toxicity, url_rules, vector_codes
from terrastat.llm.staging import small_side
from terrastat.session import scratch_path, staged
from terrastat.sources.tables import read_table

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of shuffled documents are written; returns where each document went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    written = shuffle_shards.write_shuffled_shards(docs, scratch_path(spark, "shards"), shards=8)
    text = F.col("doc.text")
    return written.select(
        "doc.doc_id",
        shuffle_shards.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digests(coded: DataFrame) -> DataFrame:
    """Number and digests of the tokens of each document, and the digest of its decoded text."""
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level tokenizer and decoded again, as digests."""
    return _digests(bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file()))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the SentencePiece model and decoded again, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _digests(sentence_pieces.encode_documents(read_table(spark, folder, "documents"), model))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def _held_out(parts: int, part: int) -> Column:
    """True for the rows that no model may learn from, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    models = language_id.train_on_sample(docs.where(~_held_out(4, 2)), vocabulary)
    return language_id.identify(docs, models).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The classifier learned from the labels of two thirds of the documents."""
    return toxicity.train_on_sample(docs, read_table(spark, folder, "labels").where(~_held_out(3, 1)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(spark, docs, folder)
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_dedup.drop_recurring_lines(read_table(spark, folder, "documents"))


def vector_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its error, that of its label and the codebooks' digest."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), keep=["label"])
    coded = staged(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.alias("c").join(small_side(staged(errors, "label-errors")).alias("e"), F.col("c.label").eqNullSafe(F.col("e.label")))
    return joined.select(
        "vec_id",
        F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents in every order, by language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
