"""From transfer rows to one priced row per sale.

A sale (``source_year``, ``id_mutation``) spans one or more rows.  Its price is
taken from its first row in file order and divided by the built area of all of
its rows.  Sales in which two or more property types each have at least two
rows cannot be classified and are left out of prices.

Everything per sale is computed by one two-level aggregation:

1. group by (sale, type code): row count, area sum and the first row;
2. group by sale: the multi-type flag, the total area and the first row.

Both levels aggregate partially before their shuffle, so a sale id that holds a
large share of all rows (rows without an id form one such group per year) is
collapsed map-side instead of landing whole in one task.  The second level
reads one row per (sale, type), far fewer than the input rows.  The first row
is the minimum of a struct led by the order column, which keeps that row whole
instead of mixing values from different rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions import price_per_m2, sale_month, section_code
from terrastat.schema import MULTITYPE_MIN_ROWS, SALE_KEY, SALE_KINDS

K = list(SALE_KEY)

SALE_ROW_COLUMNS = (
    "row_ord",
    "source_year",
    "id_mutation",
    "month",
    "code_departement",
    "code_commune",
    "code_section",
    "code_type_local",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)
# Fields of a sale's first row carried through the per-sale aggregation, led
# by the order column so that the struct minimum is the first row.
FIRST_ROW_FIELDS = (
    "row_ord",
    "month",
    "code_departement",
    "code_commune",
    "code_section",
    "code_type_local",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)
PRICED_COLUMNS = (
    "source_year",
    "id_mutation",
    "month",
    "code_departement",
    "code_commune",
    "code_section",
    "code_type_local",
    "type_local",
    "valeur_fonciere",
    "surface_totale_mutation",
    "prix_m2",
)


def filter_sales(transfers: DataFrame, natures: Iterable[str] = SALE_KINDS) -> DataFrame:
    """Keep the rows whose kind of transfer is a sale, by exact match."""
    return transfers.where(F.col("nature_mutation").isin(list(natures)))


def sale_rows(
    transfers: DataFrame,
    natures: Iterable[str] = SALE_KINDS,
    order_col: str = "row_ord",
    extra: Iterable[str] = (),
) -> DataFrame:
    """Sale rows with their month and cadastral section derived.

    ``order_col`` orders the rows of one file year (any orderable type); it is
    exposed as ``row_ord``.  ``extra`` input columns are carried along.
    Nothing but the kind of transfer is filtered.
    """
    return filter_sales(transfers, natures).select(
        F.col(order_col).alias("row_ord"),
        "source_year",
        "id_mutation",
        sale_month("date_mutation").alias("month"),
        "code_departement",
        "code_commune",
        section_code("id_parcelle").alias("code_section"),
        F.col("code_type_local").cast("int").alias("code_type_local"),
        "type_local",
        F.col("valeur_fonciere").cast("double").alias("valeur_fonciere"),
        F.col("surface_reelle_bati").cast("double").alias("surface_reelle_bati"),
        *extra,
    )


def sale_type_groups(sales: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (sale, type code), null id and null code groups included.

    ``extra`` columns of the first row are carried along."""
    return sales.groupBy(*K, "code_type_local").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("surface_reelle_bati").alias("area"),
        F.min(F.struct(*FIRST_ROW_FIELDS, *[c for c in extra if c not in FIRST_ROW_FIELDS])).alias("first"),
    )


def sale_type_counts(sales: DataFrame) -> DataFrame:
    """Rows per (sale, type code), ignoring rows with a null id or a null code."""
    return (
        sales.where(F.col("id_mutation").isNotNull() & F.col("code_type_local").isNotNull())
        .groupBy(*K, "code_type_local")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def sale_summary(sales: DataFrame, min_rows: int = MULTITYPE_MIN_ROWS, extra: Sequence[str] = ()) -> DataFrame:
    """One row per sale group (rows without an id form one group per year).

    Columns: the sale key, ``n_rows`` (all its rows), ``n_types`` (type codes
    with at least ``min_rows`` rows), ``n_codes`` (distinct non-null type
    codes), ``area`` (sum of the built areas, null when all are null) and
    ``first`` (its first row, whole).
    """
    return summary_of_groups(sale_type_groups(sales, extra), min_rows)


def summary_of_groups(groups: DataFrame, min_rows: int = MULTITYPE_MIN_ROWS) -> DataFrame:
    """The rows of ``sale_summary`` from those of ``sale_type_groups``."""
    code = F.col("code_type_local")
    return groups.groupBy(*K).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(code.isNotNull() & (F.col("n_rows") >= min_rows)).alias("n_types"),
        F.count(code).alias("n_codes"),
        F.sum("area").alias("area"),
        F.min("first").alias("first"),
    )


def excluded(summary: DataFrame, strict: bool = False) -> F.Column:
    """Predicate on ``sale_summary`` rows: the sale is left out of prices.

    Default reading: two or more type codes each have two or more rows.  Strict
    reading: the sale carries two or more distinct type codes at all.
    """
    if strict:
        return F.col("id_mutation").isNotNull() & (F.col("n_codes") >= 2)
    return F.col("id_mutation").isNotNull() & (F.col("n_types") >= 2)


def multitype_sales(summary: DataFrame) -> DataFrame:
    """Sales excluded from pricing under the default reading, with ``n_types``."""
    return summary.where(excluded(summary)).select(*K, "n_types")


def total_area(summary: DataFrame, strict: bool = False) -> DataFrame:
    """Total built area of each sale that survives the exclusion; all-null areas give 0."""
    kept = summary.where(F.col("id_mutation").isNotNull() & ~excluded(summary, strict))
    return kept.select(*K, F.coalesce(F.col("area"), F.lit(0.0)).alias("surface_totale_mutation"))


def first_rows(summary: DataFrame) -> DataFrame:
    """The first row in file order of each sale group, taken whole."""
    return summary.select(
        F.col("first.row_ord").alias("row_ord"),
        "source_year",
        "id_mutation",
        *[F.col(f"first.{name}").alias(name) for name in FIRST_ROW_FIELDS[1:]],
    )


def priced_from_summary(summary: DataFrame, strict: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Price per m2 of each sale that survives the exclusion and has a finite ratio, with
    ``extra`` columns of its first row."""
    kept = summary.where(F.col("id_mutation").isNotNull() & ~excluded(summary, strict))
    area = F.coalesce(F.col("area"), F.lit(0.0))
    priced = kept.select(
        "source_year",
        "id_mutation",
        *[F.col(f"first.{name}").alias(name) for name in FIRST_ROW_FIELDS[1:-1]],
        area.alias("surface_totale_mutation"),
        price_per_m2(F.col("first.valeur_fonciere"), area).alias("prix_m2"),
        *[F.col(f"first.{name}").alias(name) for name in extra],
    )
    return priced.where(F.col("prix_m2").isNotNull()).select(*PRICED_COLUMNS, *extra)


def priced_sales(sales: DataFrame, strict: bool = False, min_rows: int = MULTITYPE_MIN_ROWS, extra: Sequence[str] = ()) -> DataFrame:
    """One priced row per sale, from sale rows (see ``sale_rows``), with ``extra`` columns of
    its first row.

    The rows of a sale are brought together once; both aggregations of its
    summary then run in place.  Rows without an id are never priced and would
    all meet in one task, so they are left out first.
    """
    together = sales.where(F.col("id_mutation").isNotNull()).repartition(*K)
    return priced_from_summary(sale_summary(together, min_rows, extra), strict, extra)


def sale_funnel(summary: DataFrame, years: DataFrame) -> DataFrame:
    """Row counts per file year after the sale filter, the exclusion and keep-first.

    ``years`` holds the file years to report (column ``source_year``); a year
    without sale rows gets three zeros.
    """
    per_year = summary.groupBy("source_year").agg(
        F.sum("n_rows").alias("n_sale_rows"),
        F.sum(F.when(~excluded(summary), F.col("n_rows")).otherwise(F.lit(0))).alias("n_after_exclusion"),
        F.count(F.lit(1)).alias("n_first_rows"),
    )
    out = years.join(per_year, "source_year", "left")
    return out.select(
        "source_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_sale_rows", "n_after_exclusion", "n_first_rows")],
    )


def pricing_status(summary: DataFrame, reported_types: Iterable[int]) -> DataFrame:
    """Why each sale group does or does not enter the report's prices."""
    area = F.coalesce(F.col("area"), F.lit(0.0))
    price = F.col("first.valeur_fonciere")
    ratio = price_per_m2(price, area)
    code = F.col("first.code_type_local")
    month = F.col("first.month")
    status = (
        F.when(F.col("id_mutation").isNull(), "no_id")
        .when(excluded(summary), "multitype")
        .when(price.isNull(), "no_price")
        .when(area == 0, "no_area")
        .when(ratio.isNull(), "not_finite")
        .when(code.isNull() | ~code.isin(list(reported_types)), "type_not_reported")
        .when(month.isNull() | ~month.between(1, 12), "undated")
        .otherwise("reported")
    )
    return summary.select(*K, status.alias("status"))
