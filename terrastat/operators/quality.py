"""Data-quality views of the transfer files.

Each is one or two aggregations that aggregate partially before their shuffle,
so a dominant key (one department, one repeated row) is collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions import date_year, is_blank, label_slug, in_report_period
from terrastat.schema import NUMERIC_USED_COLUMNS, REPORTED_TYPES, USED_COLUMNS


def column_profile(transfers: DataFrame, columns: Iterable[str] = USED_COLUMNS) -> DataFrame:
    """Null and blank counts per file year of the columns the report uses.

    One aggregation per file year computes every count; the result is then
    unpivoted to one row per (year, column).
    """
    cols = list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        blank = F.lit(0) if c in NUMERIC_USED_COLUMNS else F.count_if(is_blank(F.col(c)))
        aggs.append(blank.alias(f"_blank_{c}"))
    per_year = transfers.groupBy("source_year").agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"_null_{c}").alias("n_null"),
            F.col(f"_blank_{c}").cast("long").alias("n_blank"),
        )
        for c in cols
    ]
    return per_year.select("source_year", F.inline(F.array(*items)))


def geo_code_mismatches(transfers: DataFrame) -> DataFrame:
    """Rows whose codes do not nest: municipality not under its department
    ('commune'), or parcel not under its municipality ('parcelle')."""
    commune = F.coalesce(~F.col("code_commune").startswith(F.col("code_departement")), F.lit(True))
    parcel = F.col("id_parcelle").isNotNull() & ~F.col("id_parcelle").startswith(F.col("code_commune"))
    tags = F.array(F.when(commune, F.lit("commune")), F.when(F.coalesce(parcel, F.lit(False)), F.lit("parcelle")))
    return transfers.select(
        "row_ord",
        F.explode(F.array_compact(tags)).alias("mismatch"),
        "source_year",
        "code_departement",
        "code_commune",
        "id_parcelle",
    )


def repeated_rows(transfers: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """Groups of two or more rows equal in every column but their position."""
    others = [c for c in transfers.columns if c != order_col]
    groups = transfers.groupBy(*others).agg(F.min(order_col).alias("first_row_ord"), F.count(F.lit(1)).alias("n_rows"))
    return groups.where(F.col("n_rows") >= 2).select("source_year", "id_mutation", "first_row_ord", "n_rows")


def label_counts(transfers: DataFrame) -> DataFrame:
    """Rows per (file year, type code, label), code and label both non-null."""
    return (
        transfers.where(F.col("code_type_local").isNotNull() & F.col("type_local").isNotNull())
        .groupBy("source_year", "code_type_local", "type_local")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def type_dictionary(transfers: DataFrame) -> DataFrame:
    """Per file year and type code, the label with the fewest rows (ties: the
    smaller label), the number of distinct labels and the chosen label's rows."""
    chosen = F.min(F.struct("n_rows", "type_local"))
    return (
        label_counts(transfers)
        .groupBy("source_year", "code_type_local")
        .agg(chosen.alias("_pick"), F.count(F.lit(1)).alias("n_labels"))
        .select(
            "source_year",
            "code_type_local",
            F.col("_pick.type_local").alias("type_local"),
            "n_labels",
            F.col("_pick.n_rows").alias("n_rows"),
        )
    )


def type_label_conflicts(transfers: DataFrame) -> DataFrame:
    """Labels of the type codes that carry two or more labels in a file year."""
    counts = label_counts(transfers)
    per_code = Window.partitionBy("source_year", "code_type_local")
    return (
        counts.withColumn("_labels", F.count(F.lit(1)).over(per_code))
        .where(F.col("_labels") >= 2)
        .select("source_year", "code_type_local", "type_local", "n_rows")
    )


def label_slug_columns(dictionary: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Report column names derived from the label the dictionary picks."""
    slug = label_slug(F.col("type_local"))
    return dictionary.where(F.col("code_type_local").isin(list(types))).select(
        "source_year",
        "code_type_local",
        slug.alias("slug"),
        F.concat(F.lit("nb_ventes_"), slug).alias("count_column"),
        F.concat(F.lit("moy_prix_m2_"), slug).alias("mean_column"),
        F.concat(F.lit("med_prix_m2_"), slug).alias("median_column"),
    )


def off_year_sales(sales_with_dates: DataFrame) -> DataFrame:
    """Sales dated in another year than their file, per (file year, date year).

    Input: sale rows carrying ``date_mutation``.  A sale's date is read from its
    first row in file order (one partial aggregation per sale); sales without
    an id and dates without a readable year are left out.
    """
    firsts = (
        sales_with_dates.where(F.col("id_mutation").isNotNull())
        .groupBy("source_year", "id_mutation")
        .agg(F.min(F.struct("row_ord", "date_mutation")).alias("_first"))
    )
    year = date_year(F.col("_first.date_mutation"))
    off = firsts.where(year.isNotNull() & (year != F.col("source_year")))
    return off.groupBy("source_year", year.alias("date_year")).agg(F.count(F.lit(1)).alias("n_sales"))


def undated_sale_rows(sales_with_dates: DataFrame) -> DataFrame:
    """Sale rows that no report period can hold, with the reason.

    Input: sale rows carrying both ``month`` and ``date_mutation``.
    """
    month = F.col("month")
    date = F.col("date_mutation")
    reason = (
        F.when(date.isNull() | (date == ""), "missing")
        .when(month.isNotNull(), "month_out_of_range")
        .otherwise("unreadable")
    )
    return sales_with_dates.where(~F.coalesce(in_report_period(month), F.lit(False))).select(
        "row_ord", "source_year", "id_mutation", "date_mutation", reason.alias("reason")
    )


def section_nesting(sales: DataFrame) -> DataFrame:
    """Per file year and municipality, how many sale rows lie in a section that carries
    another municipality's code, as after a merger."""
    foreign = F.col("code_section").isNotNull() & ~F.col("code_section").startswith(F.col("code_commune"))
    return (
        sales.groupBy("source_year", "code_commune")
        .agg(F.count("*").alias("n_rows"), F.count_if(F.col("code_section").isNull()).alias("n_no_section"), F.count_if(foreign).alias("n_foreign"))
        .withColumn("share_foreign", F.col("n_foreign") / F.col("n_rows"))
    )


def municipality_directory(transfers: DataFrame) -> DataFrame:
    """Each municipality's current name and department, from its latest row, with its
    former names, former codes (from its parcels) and postal codes.

    The rows are first reduced to the different values of each municipality, so a large
    city costs no more than its lists.
    """
    code = F.col("code_commune")
    parcel = F.when(~F.col("id_parcelle").startswith(code), F.substring("id_parcelle", 1, 5))
    different = transfers.groupBy("code_commune", "nom_commune", "code_departement", "ancien_nom_commune", parcel.alias("old_code"), "code_postal").agg(
        F.max(F.struct("source_year", "row_ord")).alias("latest")
    )
    lists = different.groupBy("code_commune").agg(
        F.max_by(F.struct("nom_commune", "code_departement"), "latest").alias("now"),
        F.collect_set("nom_commune").alias("names"),
        F.collect_set("ancien_nom_commune").alias("old_names"),
        F.collect_set("old_code").alias("old_codes"),
        F.collect_set("code_postal").alias("postal"),
    )
    other_names = F.filter("names", lambda name: name != F.col("now.nom_commune"))
    return lists.select(
        "code_commune",
        "now.nom_commune",
        "now.code_departement",
        F.array_sort(F.array_union("old_names", other_names)).alias("anciens_noms"),
        F.array_sort("old_codes").alias("anciens_codes"),
        F.array_sort("postal").alias("codes_postaux"),
    )
