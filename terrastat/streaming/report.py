"""The monthly report kept current while transfer rows stream in.

Rows arrive in load order, and rows of old periods may arrive up to two years
late; none is dropped.  All rows of a sale share their load time and arrive in
the same micro-batch, so a batch can be priced on its own.  Each batch:

1. stores its partial statistics: sale-row counts per level key and its priced
   sales, in runs that are merged as they pile up (see ``runs``);
2. finds the report periods it touches (at most twelve per file year), plus
   every month of a file year seen for the first time, which needs its twelve
   national rows;
3. recomputes those periods from the stored partials (the partition filter
   reads only them: counts are summed, medians recomputed exactly from the
   stored prices) and replaces their partitions of the stored report;
4. appends the rows it recomputed to an update log keyed by batch id.

A late row therefore updates exactly the periods of its file year and month.
Every write replaces the partitions of its batch or periods, so a batch that
re-runs after a restart gives the same store: no double counting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrastat.operators import sales as S
from terrastat.operators.report import report_from_stats
from terrastat.operators.stats import STAT_KEY, count_rows, month_spine, price_stats
from terrastat.schema import REPORT_COLUMNS, REPORT_SCHEMA
from terrastat.session import staged
from terrastat.streaming.runs import RunStore

PERIOD = ["source_year", "month"]
COUNTS = "echelle_geo string, code_geo string, source_year int, month int, code_type_local int, nb_ventes long"
PRICED = (
    "source_year int, month int, code_departement string, code_commune string, code_section string, "
    "code_type_local int, type_local string, prix_m2 double"
)


def _overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def _stores(spark: SparkSession, store: str) -> tuple[RunStore, RunStore]:
    """Sale-row counts per level key, and priced sales; both divided by report period."""

    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*STAT_KEY).agg(F.sum("nb_ventes").alias("nb_ventes"))

    return RunStore(spark, f"{store}/counts", COUNTS, PERIOD, add_up), RunStore(spark, f"{store}/priced", PRICED, PERIOD)


def _periods(df: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    return df.where(reduce(lambda a, b: a | b, [(F.col("source_year") == y) & (F.col("month") == m) for y, m in periods]))


def report_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Fold one micro-batch of transfer rows into the stored report."""
    spark = batch.sparkSession
    counts, priced = _stores(spark, store)
    sales = S.sale_rows(batch)
    own_counts = staged(count_rows(sales), "batch-counts")
    counts.add(own_counts, batch_id)
    priced.add(S.priced_sales(sales).where(F.col("month").between(1, 12)), batch_id)

    touched = {(r[0], r[1]) for r in own_counts.select("source_year", "month").distinct().collect()}
    known = {r[0] for r in counts.read(batch_id - 1).select("source_year").distinct().collect()}
    new_years = {r[0] for r in batch.select("source_year").distinct().collect()} - known
    touched |= {(y, m) for y in new_years for m in range(1, 13)}
    if not touched:
        return

    periods = sorted(touched)
    years = spark.createDataFrame([(y,) for y in sorted({y for y, _ in periods})], "source_year int")
    spine = _periods(month_spine(years), periods).select(
        F.lit("nation").alias("echelle_geo"), F.lit("all").alias("code_geo"), "source_year", "month", "code_type_local", F.lit(0).cast("long").alias("nb_ventes")
    )
    summed = _periods(counts.read(batch_id), periods).unionByName(spine).groupBy(*STAT_KEY).agg(F.sum("nb_ventes").alias("nb_ventes"))
    prices = price_stats(_periods(priced.read(batch_id), periods))
    report = staged(report_from_stats(summed.join(prices, STAT_KEY, "left")), "batch-report")
    _overwrite(report, f"{store}/report", "annee_mois")
    _overwrite(report.withColumn("batch_id", F.lit(batch_id)), f"{store}/updates", "batch_id")


def start_report_stream(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start folding a stream of transfer rows into the report stored under ``store``."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: report_batch(df, bid, store)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def transfer_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of transfer rows from parquet files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report, in report column order."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{store}/report").select(*REPORT_COLUMNS)
