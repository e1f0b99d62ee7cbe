"""Judge URLs by a list of host and path rules.

A rule names a host (which covers its subdomains) and the start of a path.  Each URL
is expanded into its host suffixes and slash-ended path prefixes; these expressions
meet the rules in an equi-join on the first 32 bits of their SHA-256, after which the
full digests and the rule's whole path are compared.  Of the rules that fit, the one
with the longest text wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8  # hex digits of the digest that the join uses


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _path_prefixes(path: Column) -> Column:
    parts = F.split(path, "/")
    ends = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(F.lit("")), F.transform(ends, lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))


def _digest(host: Column, prefix: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, prefix), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``.

    ``rules`` has the columns ``host, path, verdict``.  A rule fits when the URL's host
    is the rule's host or below it and the URL's path starts with the rule's path.  The
    longest rule text (host and path) wins; of equally long ones the longer host, then
    ``block`` before ``allow``.  Pages without a fitting rule get ``rule`` null and the
    verdict ``default``; so do null URLs, whose host and path are empty.  Repeated pages
    are all returned; other columns of ``pages`` are ignored.
    """
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))

    rule_dir = F.regexp_extract("path", r"(?s)\A(.*/)?", 1)  # the path up to its last slash
    keyed = (
        rules.where(F.col("host").isNotNull())
        .select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .select(
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("rule_path"),
            F.length("host").alias("host_length"),
            F.col("verdict").alias("rule_verdict"),
            _digest(F.col("host"), rule_dir).alias("rule_digest"),
        )
        .withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS))
    )

    # Each different host and path is expanded and judged once, however many pages have it.
    expressions = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(_host_suffixes(F.col("host"))).alias("suffix"))
        .select("host", "path", "suffix", F.explode(_path_prefixes(F.col("path"))).alias("prefix"))
        .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    fits = expressions.join(keyed, "short").where((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
    precedence = F.struct(F.length("rule"), F.col("host_length"), F.col("rule_verdict"))  # "block" sorts after "allow"
    winners = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", F.col("rule_verdict").alias("verdict")), precedence).alias("winner"))
    return judged.join(winners, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )
