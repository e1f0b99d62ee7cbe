"""The report in its legacy file format.

The legacy report file is one CSV file whose statistics columns are named from type
labels (``nb_ventes_`` + the label's slug), and whose numbers keep the float format of a
column with gaps (``3.0``, ``2500.0``).  This module writes that format:

* below the nation, figures are grouped by the slug of the rows' own labels; national
  figures stand under the label that the type dictionary picks for the file year;
* columns stand in the order in which they first appear, month by month;
* means and medians, and counts with an empty cell in their column, are written as
  ``N.0``; other counts as ``N``.

The legacy job stopped on inputs it could not handle.  ``legacy_failures`` lists them, and
``fail_like_legacy=True`` raises on them instead of writing.

Only labels, their months and one flag per column are brought to the driver; they are
bounded by years, months and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions import in_report_period, label_slug, period_label
from terrastat.operators import quality as Q
from terrastat.operators import sales as S
from terrastat.operators.report import report_sort_keys, transfer_years
from terrastat.operators.stats import level_statistics
from terrastat.schema import GEO_LEVELS, NATION, REPORTED_TYPES, STAT_PREFIXES, TYPE_SLUGS
from terrastat.session import staged
from terrastat.sources.report_csv import whole_number
from terrastat.sources.text import numbered_lines

_FIELDS = ("nb_ventes", "moy_prix_m2", "med_prix_m2")


class LegacyFormatError(ValueError):
    """The input holds cases on which the legacy job stops."""


def legacy_failures(transfers: DataFrame) -> DataFrame:
    """Per file year, the causes that stop the legacy job: a sale row whose
    date has no month field, a reported type code absent from the year, no
    repeated (sale, type) pair, or two labels of a code with the same slug."""
    sales = S.sale_rows(transfers, extra=["date_mutation"])
    undated = sales.where(
        F.col("date_mutation").isNull() | (F.size(F.split(F.col("date_mutation"), "-")) < 2) | F.col("month").isNull()
    ).select("source_year", F.lit("undated_sale_row").alias("cause"))
    years = transfers.select("source_year").distinct()
    codes = Q.label_counts(transfers).select("source_year", "code_type_local").distinct()
    wanted = years.select("source_year", F.explode(F.array(*[F.lit(t) for t in REPORTED_TYPES])).alias("code_type_local"))
    missing = wanted.join(codes, ["source_year", "code_type_local"], "left_anti").select(
        "source_year", F.lit("missing_type").alias("cause")
    )
    repeated = S.sale_type_counts(S.sale_rows(transfers)).where(F.col("n_rows") >= 2).select("source_year").distinct()
    no_pair = years.join(repeated, "source_year", "left_anti").select("source_year", F.lit("no_repeated_pair").alias("cause"))
    slugs = Q.label_counts(transfers).where(F.col("code_type_local").isin(list(REPORTED_TYPES)))
    clash = (
        slugs.groupBy("source_year", label_slug(F.col("type_local")).alias("_slug"))
        .agg(F.countDistinct("type_local").alias("_labels"))
        .where(F.col("_labels") >= 2)
        .select("source_year", F.lit("label_slug_clash").alias("cause"))
    )
    return undated.unionByName(missing).unionByName(no_pair).unionByName(clash).distinct()


def _labels_by_month(rows: DataFrame) -> dict[tuple[int, int], dict[str, list[str]]]:
    """Per (file year, month) and level, the slugs of the labels that rows have there, by label."""
    seen = (
        rows.where(F.col("code_type_local").isin(list(REPORTED_TYPES)) & F.col("type_local").isNotNull() & in_report_period("month"))
        .groupBy("source_year", "month", "type_local", label_slug("type_local").alias("slug"))
        .agg(*[F.count(code).alias(level) for level, code in GEO_LEVELS])
    )
    found: dict = {}
    for r in sorted(seen.collect(), key=lambda r: r.type_local):
        for level, _ in GEO_LEVELS:
            if r[level]:
                found.setdefault((r.source_year, r.month), {}).setdefault(level, []).append(r.slug)
    return found


def _column_order(counted: dict, priced: dict, national: dict[tuple[int, int], str]) -> list[str]:
    """All columns in the order in which the months, one after another, bring them."""
    order: list[str] = []
    count, *prices = STAT_PREFIXES
    for year in sorted({year for year, _ in national}):
        for month in range(1, 13):
            for level, _ in GEO_LEVELS:
                order.append("code_geo")
                order += [count + slug for slug in counted.get((year, month), {}).get(level, [])]
                order += [prefix + slug for prefix in prices for slug in priced.get((year, month), {}).get(level, [])]
                order.append("echelle_geo")
            order += [prefix + national[year, code] for code in REPORTED_TYPES for prefix in STAT_PREFIXES]
            order.append("annee_mois")
    return list(dict.fromkeys(order))


def legacy_report(transfers: DataFrame) -> DataFrame:
    """The monthly report with label-derived statistics columns (still typed)."""
    sales = S.sale_rows(transfers)
    priced = staged(S.priced_sales(sales), "priced-sales")
    years = transfer_years(transfers)
    counted_labels, priced_labels = _labels_by_month(sales), _labels_by_month(priced)
    picked = {(r.source_year, r.code_type_local): r.slug for r in Q.label_slug_columns(Q.type_dictionary(transfers)).collect()}
    national = {(r[0], code): picked.get((r[0], code), TYPE_SLUGS[code]) for r in years.collect() for code in REPORTED_TYPES}

    # Below the nation a slug takes the place of the type code; the statistics are the same.
    slugs = sorted({s for labels in (counted_labels, priced_labels) for levels in labels.values() for found in levels.values() for s in found})

    def by_label(rows: DataFrame) -> DataFrame:
        place = F.array_position(F.array(*map(F.lit, slugs)).cast("array<string>"), label_slug("type_local")).cast("int")
        return rows.withColumn("code_type_local", F.when(F.col("code_type_local").isin(list(REPORTED_TYPES)), place))

    local = level_statistics(by_label(sales), by_label(priced), None, national=False, types=range(1, len(slugs) + 1))
    whole = level_statistics(sales, priced, years, levels=(), national=True)
    names = F.array(*map(F.lit, slugs)).cast("array<string>")
    dictionary = F.create_map(*[F.lit(x) for (year, code), slug in national.items() for x in (f"{year}-{code}", slug)]) if national else F.lit(None)
    long = local.withColumn("slug", F.get(names, F.col("code_type_local") - 1)).unionByName(
        whole.withColumn("slug", F.element_at(dictionary, F.concat_ws("-", "source_year", "code_type_local")) if national else F.lit(""))
    )
    columns = _column_order(counted_labels, priced_labels, national) or ["code_geo", "echelle_geo", "annee_mois"]
    cells = {prefix + slug: F.max(F.when(F.col("slug") == slug, F.col(field))) for prefix, field in zip(STAT_PREFIXES, _FIELDS) for slug in {*slugs, *national.values()}}
    wide = long.groupBy("echelle_geo", "code_geo", "source_year", "month").agg(F.count("moy_prix_m2").alias("_means"), *[cells[c].alias(c) for c in columns if c in cells])
    kept = wide.where((F.col("echelle_geo") == NATION[0]) | (F.col("_means") > 0))
    return staged(kept.withColumn("annee_mois", period_label("source_year", "month")).select(*columns), "report-rows")


def float_text(value: F.Column) -> F.Column:
    """A whole number as a float is printed: ``2500.0``, and ``1.25e+16`` from 1e16 on."""
    large = F.regexp_replace(F.replace(value.cast("double").cast("string"), F.lit("E"), F.lit("e+")), r"\.0e", "e")
    return F.when(value >= 1e16, large).otherwise(F.concat(whole_number(value), F.lit(".0")))


def _csv_field(col: F.Column) -> F.Column:
    text = col.cast("string")
    needs_quotes = text.contains(",") | text.contains('"') | text.contains("\n") | text.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def legacy_lines(report: DataFrame) -> DataFrame:
    """CSV lines of a legacy report with their sort keys (``_k0``..``_k2``)."""
    stat_cols = [c for c in report.columns if c.startswith(STAT_PREFIXES)]
    gaps = report.agg(F.count(F.lit(1)), *[(F.count(F.lit(1)) - F.count(c)).alias(c) for c in stat_cols]).first().asDict()
    formatted = []
    for c in report.columns:
        if c in stat_cols:
            as_float = gaps[c] > 0 or not c.startswith("nb_")
            formatted.append(float_text(F.col(c)) if as_float else whole_number(F.col(c)))
        else:
            formatted.append(F.col(c))
    keys = [k.alias(f"_k{i}") for i, k in enumerate(report_sort_keys())]
    return report.select(*keys, F.concat_ws(",", *[_csv_field(f) for f in formatted]).alias("line"))


def write_legacy_report(spark: SparkSession, transfers: DataFrame, folder: str, fail_like_legacy: bool = False) -> DataFrame:
    """Write the legacy report file (one text file, header first) into ``folder``
    and return its numbered lines."""
    if fail_like_legacy:
        causes = sorted({(r.source_year, r.cause) for r in legacy_failures(transfers).collect()})
        if causes:
            raise LegacyFormatError(f"the legacy job stops on these inputs: {causes}")
    report = legacy_report(transfers)
    header = spark.createDataFrame([("", -1, "", ",".join(report.columns))], "_k0 string, _k1 int, _k2 string, line string")
    lines = header.unionByName(legacy_lines(report))
    lines.repartition(1).sortWithinPartitions("_k0", "_k1", "_k2").select("line").write.mode("append").text(folder)
    return numbered_lines(spark, f"{folder.rstrip('/')}/part-*").select("line_no", "line")
