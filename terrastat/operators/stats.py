"""Sale counts and price statistics per file year, month, area and property type.

Counts and prices describe different populations on purpose: counts are sale
*rows* (identical rows and excluded multi-type sales included), prices are
priced *sales*.  Both are expanded once into one row per geographic level the
row belongs to (department, municipality, section and the nation), so every
level is computed by the same aggregations instead of one pass per level.

Below the nation a row needs a non-null code at that level and a non-null type
label; the local count is the number of rows with a price.  At the nation the
count is every sale row of the type and the month, whatever its price, place
or label, and every month of every file year is present.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, round_half_even
from terrastat.operators.median import approx_median, median_stats
from terrastat.schema import GEO_LEVELS, NATION, REPORTED_TYPES

STAT_KEY = ["echelle_geo", "code_geo", "source_year", "month", "code_type_local"]
LONG_COLUMNS = STAT_KEY + ["nb_ventes", "moy_prix_m2", "med_prix_m2"]


def expand_levels(
    df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[tuple[str, str]] = GEO_LEVELS,
    national: bool = True,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """One row per input row of a reported type and month, per level it falls in.

    Output: ``STAT_KEY`` and ``measures``.  Rows without a type label or without a
    code at a level do not appear there; the nation has every row.
    """
    labelled = F.col("type_local").isNotNull()
    places = [F.struct(F.lit(name).alias("echelle_geo"), F.when(labelled, F.col(code)).alias("code_geo")) for name, code in levels]
    if national:
        places.append(F.struct(F.lit(NATION[0]).alias("echelle_geo"), F.lit(NATION[1]).alias("code_geo")))
    kept = df.where(F.col("code_type_local").isin(list(types)) & in_report_period("month"))
    exploded = kept.select("source_year", "month", "code_type_local", *measures, F.inline(F.array(*places)))
    return exploded.where(F.col("code_geo").isNotNull()).select(*STAT_KEY, *measures)


def count_rows(
    sales: DataFrame,
    levels=GEO_LEVELS,
    national: bool = True,
    types=REPORTED_TYPES,
    years: DataFrame | None = None,
) -> DataFrame:
    """Sale rows per level key: rows with a price below the nation, all rows at the nation.

    The rows are counted once by everything that decides their levels, and only
    these counts are expanded and added up.  With ``years``, every national (file
    year, month, type) gets a row, with a count of 0 when it has no sale row: the
    month spine is added to the counts instead of being joined afterwards.
    """
    codes = [code for _, code in levels]
    # Only whether there is a label matters here, not which.
    label = F.when(F.col("type_local").isNotNull(), F.lit("")).alias("type_local")
    counted = (
        sales.where(F.col("code_type_local").isin(list(types)) & in_report_period("month"))
        .groupBy("source_year", "month", "code_type_local", label, *codes)
        .agg(F.count(F.lit(1)).alias("_all"), F.count("valeur_fonciere").alias("_priced"))
    )
    rows = expand_levels(counted, ["_all", "_priced"], levels, national, types)
    rows = rows.select(*STAT_KEY, F.when(F.col("echelle_geo") == NATION[0], F.col("_all")).otherwise(F.col("_priced")).alias("_n"))
    if national and years is not None:
        spine = month_spine(years, types).select(
            F.lit(NATION[0]).alias("echelle_geo"),
            F.lit(NATION[1]).alias("code_geo"),
            "source_year",
            "month",
            "code_type_local",
            F.lit(0).cast("long").alias("_n"),
        )
        rows = rows.unionByName(spine)
    return rows.groupBy(*STAT_KEY).agg(F.sum("_n").alias("nb_ventes"))


def price_stats(
    priced: DataFrame,
    levels=GEO_LEVELS,
    national: bool = True,
    types=REPORTED_TYPES,
    approximate: bool = False,
) -> DataFrame:
    """Rounded mean and median price per m2 per level key, over priced sales."""
    rows = expand_levels(priced, ["prix_m2"], levels, national, types)
    if approximate:
        agg = rows.groupBy(*STAT_KEY).agg(
            F.avg("prix_m2").alias("_mean"),
            approx_median("prix_m2").alias("_median"),
            F.count(F.lit(1)).alias("n_priced"),
        )
    else:
        agg = median_stats(rows, STAT_KEY, "prix_m2").select(
            *STAT_KEY, F.col("n").alias("n_priced"), F.col("mean").alias("_mean"), F.col("median").alias("_median")
        )
    return agg.select(
        *STAT_KEY,
        "n_priced",
        round_half_even("_mean").alias("moy_prix_m2"),
        round_half_even("_median").alias("med_prix_m2"),
    )


def month_spine(years: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Every (file year, month 1-12, type code) for the file years in ``years``."""
    return years.select(
        "source_year",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
        F.explode(F.array(*[F.lit(int(t)) for t in types])).alias("code_type_local"),
    )


def level_statistics(
    sales: DataFrame,
    priced: DataFrame,
    years: DataFrame | None,
    levels=GEO_LEVELS,
    national: bool = True,
    types=REPORTED_TYPES,
    approximate: bool = False,
) -> DataFrame:
    """Long statistics for all levels in one plan.

    Local rows exist where the level key has at least one counted row; national
    rows exist for every month of every file year in ``years``.
    """
    counts = count_rows(sales, levels, national, types, years)
    prices = price_stats(priced, levels, national, types, approximate)
    return counts.join(prices, STAT_KEY, "left").select(*LONG_COLUMNS)


def area_type_stats(sales: DataFrame, priced: DataFrame, levels=GEO_LEVELS, types=REPORTED_TYPES) -> DataFrame:
    """Counts, rounded mean and exact median per level key below the nation."""
    stats = level_statistics(sales, priced, None, levels, national=False, types=types)
    return stats.select(
        "echelle_geo", "source_year", "month", "code_geo", "code_type_local", "nb_ventes", "moy_prix_m2", "med_prix_m2"
    )


def national_monthly_stats(sales: DataFrame, priced: DataFrame, years: DataFrame, types=REPORTED_TYPES) -> DataFrame:
    """National counts and prices per file year, month and type, every month present."""
    stats = level_statistics(sales, priced, years, levels=(), national=True, types=types)
    return stats.select("source_year", "month", "code_type_local", "nb_ventes", "moy_prix_m2", "med_prix_m2")


def department_median_price(priced: DataFrame, types=REPORTED_TYPES) -> DataFrame:
    """Rounded exact median price per m2 per file year, month, department and type."""
    rows = expand_levels(priced, ["prix_m2"], (("departement", "code_departement"),), national=False, types=types)
    return median_stats(rows, STAT_KEY, "prix_m2").select(
        "source_year",
        "month",
        F.col("code_geo").alias("code_departement"),
        "code_type_local",
        F.col("n").alias("n_priced"),
        round_half_even("median").alias("med_prix_m2"),
    )
