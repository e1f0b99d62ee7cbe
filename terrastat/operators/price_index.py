"""A price index from properties that were sold more than once.

Medians move when other kinds of properties are sold, not only when prices change.  Comparing
each parcel with itself avoids that: every two successive sales of a parcel say how much prices
rose between their months, and least squares finds the levels that fit all of them best.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, period_label
from terrastat.schema import REPORTED_TYPES


def repeat_sales(priced: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Price changes between successive sales of one parcel, added up by their two months.

    ``priced`` are priced sales with their first row's ``id_parcelle`` and ``row_ord``.  Per
    ``code_type_local, earlier, later`` (months counted from year 0): ``n`` pairs of sales and
    the sum ``change`` of their logarithmic price changes.

    Two sales within one month make no pair, so only the first and the last sale of a month
    matter.  They are found before the shuffle, and a parcel leaves at most one row a month.
    """
    month = (F.col("source_year") * 12 + F.col("month") - 1).alias("later")
    sold = priced.where(F.col("code_type_local").isin(list(types)) & in_report_period("month") & (F.col("prix_m2") > 0) & F.col("id_parcelle").isNotNull())
    monthly = sold.groupBy("code_type_local", "id_parcelle", month).agg(F.min_by("prix_m2", "row_ord").alias("first"), F.max_by("prix_m2", "row_ord").alias("last"))
    parcel = Window.partitionBy("code_type_local", "id_parcelle").orderBy("later")
    pairs = monthly.select("code_type_local", F.lag("later").over(parcel).alias("earlier"), "later", F.ln(F.col("first") / F.lag("last").over(parcel)).alias("change"))
    return pairs.where(F.col("earlier").isNotNull()).groupBy("code_type_local", "earlier", "later").agg(F.count("*").alias("n"), F.sum("change").alias("change"))


def fitted_levels(earlier: np.ndarray, later: np.ndarray, n: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and least-squares level of each month ``0, 1, ...``, the first one at 0.

    A month that no chain of pairs links to the first has no level (NaN).
    """
    size = max(later.max(), earlier.max()) + 1
    normal, right = np.zeros((size, size)), np.zeros(size)
    for a, b in ((earlier, later), (later, earlier)):
        np.add.at(normal, (a, a), n)
        np.add.at(normal, (a, b), -n)
    np.add.at(right, later, change)
    np.add.at(right, earlier, -change)
    linked = np.arange(size) == 0
    while (more := linked | (normal[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    levels = np.where(linked, 0.0, np.nan)
    free = np.flatnonzero(linked)[1:]
    levels[free] = np.linalg.solve(normal[np.ix_(free, free)], right[free])
    return normal.diagonal(), levels


def repeat_sales_index(priced: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Monthly price index per type, 100 in its first month with a repeated sale.

    Only sums by pairs of months reach the driver, however many sales there are.
    """
    spark, pairs = priced.sparkSession, repeat_sales(priced, types).toPandas()
    rows = []
    for code, found in pairs.groupby("code_type_local"):
        months, place = np.unique(found[["earlier", "later"]].to_numpy(np.int64), return_inverse=True)
        place = place.reshape(-1, 2)
        count, level = fitted_levels(place[:, 0], place[:, 1], found["n"].to_numpy(np.float64), found["change"].to_numpy())
        rows += [(int(m), int(code), int(k), None if np.isnan(b) else float(100 * np.exp(b))) for m, k, b in zip(months, count, level)]
    index = spark.createDataFrame(rows, "at int, code_type_local int, n_pairs long, prix_index double")
    return index.select(period_label(F.expr("at div 12").cast("int"), F.col("at") % 12 + 1).alias("annee_mois"), "code_type_local", "n_pairs", "prix_index")
