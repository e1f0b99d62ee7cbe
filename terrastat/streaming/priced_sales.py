"""Priced sales kept current while the rows of one sale arrive apart.

A sale may be added to at any time: a further row changes its area, can become its first row and
can make it a multi-type sale, which is not priced.  What a sale needs from its rows adds up: row
count and area per property type, and the first row.  Each batch

1. adds these sums of its own rows to the ``parts`` store;
2. reads the sums of the sales that it touches, and prices these sales anew;
3. adds their new state to the ``sales`` store, where a later state replaces an earlier one; a sale
   that is no longer priced is withdrawn by a state without a price.

Both stores are divided by the sale's id, so a batch opens only the divisions it touches.  No row
is too late, and how the stream is cut into batches does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrastat.operators import sales as S
from terrastat.session import staged
from terrastat.streaming.runs import RunStore

DIVISIONS = 64
FIRST = (
    "struct<row_ord: long, month: int, code_departement: string, code_commune: string, code_section: string, "
    "code_type_local: int, type_local: string, valeur_fonciere: double, surface_reelle_bati: double>"
)
PARTS = f"source_year int, id_mutation string, code_type_local int, n_rows long, area double, first {FIRST}, division int"
PRICED = (
    "month int, code_departement string, code_commune string, code_section string, code_type_local int, type_local string, "
    "valeur_fonciere double, surface_totale_mutation double, prix_m2 double"
)
STATES = f"source_year int, id_mutation string, batch_id long, {PRICED}, division int"


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Add up the parts of each sale and type."""
    sums = [F.sum("n_rows").alias("n_rows"), F.sum("area").alias("area"), F.min("first").alias("first"), F.first("division").alias("division")]
    return parts.groupBy(*S.K, "code_type_local").agg(*sums)


def _latest(states: DataFrame) -> DataFrame:
    """The latest state of each sale."""
    state = F.struct("batch_id", *[c for c in states.columns if c not in ("batch_id", *S.K)])
    return states.groupBy(*S.K).agg(F.max_by(state, "batch_id").alias("state")).select(*S.K, "state.*").select(*states.columns)


def _stores(spark: SparkSession, store: str) -> tuple[RunStore, RunStore]:
    return RunStore(spark, f"{store}/parts", PARTS, ["division"], _merge_parts), RunStore(spark, f"{store}/sales", STATES, ["division"], _latest)


def price_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Fold one micro-batch of transfer rows into the stored sales."""
    spark = batch.sparkSession
    parts, states = _stores(spark, store)
    rows = S.sale_rows(batch).where(F.col("id_mutation").isNotNull())
    division = F.pmod(F.xxhash64(*S.K), F.lit(DIVISIONS)).cast("int")
    parts.add(S.sale_type_groups(rows).withColumn("division", division), batch_id)

    touched = staged(rows.select(*S.K, division.alias("division")).distinct(), "touched-sales")
    divisions = [r.division for r in touched.select("division").distinct().collect()]
    known = parts.read(batch_id).where(F.col("division").isin(divisions)).join(touched.select(*S.K), S.K, "left_semi")
    priced = S.priced_from_summary(S.summary_of_groups(_merge_parts(known)))
    states.add(touched.join(priced, S.K, "left").withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)


def start_priced_sales_stream(stream: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start folding a stream of transfer rows into the sales stored under ``store``."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: price_batch(df, batch_id, store)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sale_changes(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The sales that a batch priced, revised or, where ``prix_m2`` is null, withdrew."""
    return _stores(spark, store)[1].read(batch_id).where(F.col("batch_id") == batch_id).select(*S.PRICED_COLUMNS)


def read_priced_sales(spark: SparkSession, store: str, batch_id: int | None = None) -> DataFrame:
    """The priced sales as known after a batch, by default the last one."""
    return _latest(_stores(spark, store)[1].read(batch_id)).where(F.col("prix_m2").isNotNull()).select(*S.PRICED_COLUMNS)
