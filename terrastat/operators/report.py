"""The wide monthly report and its other shapes.

One report row per (period, level, area code).  The long statistics are
pivoted into one column triple per reported type with conditional aggregates,
which keep the difference between a type without rows (null count) and a type
whose rows all lack a price (count 0).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import period_label
from terrastat.operators import sales as S
from terrastat.operators.stats import level_statistics
from terrastat.session import staged
from terrastat.schema import (
    GEO_LEVELS,
    LEVEL_RANK,
    NATION,
    REPORT_COLUMNS,
    REPORTED_TYPES,
    SALE_KINDS,
    STAT_PREFIXES,
    TYPE_SLUGS,
)

_STAT_FIELDS = ("nb_ventes", "moy_prix_m2", "med_prix_m2")


def pivot_by_type(stats: DataFrame, slugs: dict[int, str] = TYPE_SLUGS) -> DataFrame:
    """Long statistics to one row per (level, area, year, month), one column per type and statistic."""
    aggs = []
    for prefix, field in zip(STAT_PREFIXES, _STAT_FIELDS):
        for code, slug in slugs.items():
            aggs.append(F.max(F.when(F.col("code_type_local") == code, F.col(field))).alias(prefix + slug))
    aggs.append(F.count("moy_prix_m2").alias("_n_means"))
    return stats.groupBy("echelle_geo", "code_geo", "source_year", "month").agg(*aggs)


def report_from_stats(stats: DataFrame, slugs: dict[int, str] = TYPE_SLUGS) -> DataFrame:
    """Shape long statistics into the report.

    Local area-months appear only when at least one type has a mean price;
    national rows always appear.
    """
    wide = pivot_by_type(stats, slugs)
    wide = wide.where((F.col("echelle_geo") == NATION[0]) | (F.col("_n_means") > 0))
    return wide.select(
        "code_geo",
        *[c for c in REPORT_COLUMNS if c[:3] in ("nb_", "moy", "med")],
        "echelle_geo",
        period_label("source_year", "month").alias("annee_mois"),
    ).select(*REPORT_COLUMNS)


def transfer_years(transfers: DataFrame) -> DataFrame:
    """The file years present in a transfer table."""
    return transfers.select("source_year").distinct()


def monthly_report(
    transfers: DataFrame,
    natures: Iterable[str] = SALE_KINDS,
    types: Iterable[int] = REPORTED_TYPES,
    levels=GEO_LEVELS,
    strict: bool = False,
    approximate: bool = False,
    order_col: str = "row_ord",
) -> DataFrame:
    """The monthly report over every file year of ``transfers`` in one plan.

    ``strict`` leaves out of prices every sale with two or more type codes;
    ``approximate`` uses bounded-sketch medians instead of exact ones.  The
    priced sales feed four levels and the median's passes, so they are
    written once to the checkpoint folder when one is configured.
    """
    sales = S.sale_rows(transfers, natures, order_col)
    priced = staged(S.priced_sales(sales, strict=strict), "priced-sales")
    stats = level_statistics(sales, priced, transfer_years(transfers), levels, True, tuple(types), approximate)
    return report_from_stats(stats)


def report_sort_keys() -> list[F.Column]:
    """Report order: period, level (department, commune, section, nation), then code."""
    rank = F.create_map(*[x for name, r in LEVEL_RANK.items() for x in (F.lit(name), F.lit(r))])
    return [F.col("annee_mois"), rank[F.col("echelle_geo")], F.col("code_geo")]


def report_order(report: DataFrame) -> DataFrame:
    """Sort a report by period, level (department, commune, section, nation), then code."""
    return report.orderBy(*report_sort_keys())


def report_long(report: DataFrame, slugs: dict[int, str] = TYPE_SLUGS) -> DataFrame:
    """Unpivot the report: one row per report row and reported type."""
    entries = [
        F.struct(
            F.lit(int(code)).alias("code_type_local"),
            F.lit(slug).alias("type_slug"),
            F.col(f"nb_ventes_{slug}").alias("nb_ventes"),
            F.col(f"moy_prix_m2_{slug}").alias("moy_prix_m2"),
            F.col(f"med_prix_m2_{slug}").alias("med_prix_m2"),
        )
        for code, slug in slugs.items()
    ]
    return report.select("annee_mois", "echelle_geo", "code_geo", F.inline(F.array(*entries)))
