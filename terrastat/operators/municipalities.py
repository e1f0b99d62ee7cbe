"""Municipalities that merged, and price series that run through their mergers.

A parcel keeps the code of the municipality it was registered in, while its rows carry the one
in force.  So when parcels of a code appear under another one, and the code itself never again,
it has been replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, round_half_even
from terrastat.operators.median import median_stats
from terrastat.schema import REPORTED_TYPES
from terrastat.session import staged

CODE_LENGTH = 5


def replaced_codes(transfers: DataFrame) -> DataFrame:
    """``code_commune, code_actuel`` for each replaced code: the code that its territory has
    today, through any number of mergers.

    A code's successor stands on later rows than the code itself, so the chains have no
    cycles.  Each round doubles the number of mergers that have been followed.
    """
    order = F.struct("source_year", "row_ord")
    former = F.substring("id_parcelle", 1, CODE_LENGTH)
    moved = transfers.where((F.length(former) == CODE_LENGTH) & (former != F.col("code_commune")))
    moved = moved.groupBy(former.alias("code")).agg(F.max(F.struct(order.alias("at"), "code_commune")).alias("last"))
    used = transfers.groupBy(F.col("code_commune").alias("code")).agg(F.max(order).alias("used"))
    steps = moved.join(used, "code", "left").where(F.col("used").isNull() | (F.col("last.at") > F.col("used")))
    steps = staged(steps.select("code", F.col("last.code_commune").alias("now")), "replaced-codes")
    while True:
        further = steps.select(F.col("code").alias("now"), F.col("now").alias("next"))
        followed = steps.join(further, "now", "left").select("code", F.coalesce("next", "now").alias("now"), F.col("next").isNotNull().alias("moved"))
        followed = staged(followed, "replaced-codes")
        steps = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return steps.select(F.col("code").alias("code_commune"), F.col("now").alias("code_actuel"))


def merged_prices(priced: DataFrame, replaced: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Yearly median price per m² of each municipality as it stands today, per type, with the
    codes that its sales carry."""
    key = ["code_commune", "source_year", "code_type_local"]
    sold = priced.where(F.col("code_type_local").isin(list(types)) & in_report_period("month") & F.col("type_local").isNotNull())
    placed = sold.join(replaced, "code_commune", "left").select(
        F.coalesce("code_actuel", "code_commune").alias("code_commune"), F.col("code_commune").alias("code"), "source_year", "code_type_local", "prix_m2"
    )
    placed = staged(placed, "placed-sales")
    codes = placed.groupBy(*key).agg(F.array_sort(F.collect_set("code")).alias("codes"))
    stats = median_stats(placed, key, "prix_m2")
    return stats.join(codes, key).select(*key, F.col("n").alias("n_priced"), round_half_even("median").alias("med_prix_m2"), "codes")
