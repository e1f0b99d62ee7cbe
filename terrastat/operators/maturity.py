"""How the national figures of a month settle while its rows keep arriving.

A row is known from the first month start after its load time.  Which rows of a sale are known
decides its first row, its area and whether it is excluded, so a sale has one state for each
month in which rows of it arrived; mostly a single one.  Each state is priced like a sale of its
own and counts from its month until the next state takes over.  One ordering of the states'
prices then gives the medians of all cut-offs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, round_half_even
from terrastat.operators import sales as S
from terrastat.operators.ranks import middle, middle_ranks, rank_values
from terrastat.operators.stats import month_spine
from terrastat.schema import REPORTED_TYPES
from terrastat.session import staged

PERIOD = ["source_year", "month", "code_type_local"]
MONTHS_AFTER = 24


def known_from(loaded_at: Column | str) -> Column:
    """Number of the first month, counted from year 0, at whose start (UTC) a row is known."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(loaded_at) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day)


def sale_states(sales: DataFrame) -> DataFrame:
    """The known rows of each sale, once for every month in which its known rows change.

    ``sales`` are sale rows with ``known_from``.  The id of a state is the sale's id with the
    month from which it holds and the one from which it does not any more.
    """
    months = F.collect_set("known_from").over(Window.partitionBy(*S.K))
    rows = sales.where(F.col("id_mutation").isNotNull() & F.col("known_from").isNotNull()).withColumn("months", months)
    rows = rows.withColumn("since", F.explode(F.filter("months", lambda m: m >= F.col("known_from"))))
    until = F.array_min(F.filter("months", lambda m: m > F.col("since")))
    return rows.withColumn("id_mutation", F.struct("id_mutation", "since", until.alias("until"))).drop("months", "since", "known_from")


def report_maturity(transfers: DataFrame, years: DataFrame, types: Iterable[int] = REPORTED_TYPES, months_after: int = MONTHS_AFTER) -> DataFrame:
    """National count, mean and median per month and type as known 0 to ``months_after``
    months after its end, and the share of the count known by then.

    Every month of the file years in ``years`` has its rows, also without a sale.  Rows
    without a load time are never known, but belong to the full count.
    """
    delays = range(months_after + 1)
    sales = S.sale_rows(transfers, extra=[known_from("loaded_at").alias("known_from")])
    month_end = F.col("source_year") * 12 + F.col("month")  # number of the month after

    reported = sales.where(F.col("code_type_local").isin(list(types)) & in_report_period("month"))
    counts = reported.groupBy(*PERIOD).agg(F.count("*").alias("total"), *[F.count_if(F.col("known_from") <= month_end + k).alias(f"rows{k}") for k in delays])

    states = staged(S.priced_sales(sale_states(sales)), "sale-states")
    states = states.where(F.col("code_type_local").isin(list(types)) & in_report_period("month"))
    since, until = F.col("id_mutation.since"), F.col("id_mutation.until")
    holds = {f"n{k}": F.when((since <= month_end + k) & (until.isNull() | (until > month_end + k)), 1).otherwise(0) for k in delays}
    medians = rank_values(states, PERIOD, "prix_m2", holds, {name: rank for k in delays for name, rank in middle_ranks(f"median{k}", f"n{k}").items()})
    means = states.groupBy(*PERIOD).agg(*[F.avg(F.when(holds[f"n{k}"] == 1, F.col("prix_m2"))).alias(f"mean{k}") for k in delays])

    wide = month_spine(years, types).join(counts, PERIOD, "left").join(medians, PERIOD, "left").join(means, PERIOD, "left")
    known = [
        F.struct(
            F.lit(k).alias("months_after"),
            F.coalesce(F.col(f"rows{k}"), F.lit(0)).alias("nb_ventes"),
            round_half_even(f"mean{k}").alias("moy_prix_m2"),
            round_half_even(middle(f"median{k}")).alias("med_prix_m2"),
            (F.col(f"rows{k}") / F.col("total")).alias("share_known"),
        )
        for k in delays
    ]
    return wide.select(*PERIOD, F.inline(F.array(*known)))
