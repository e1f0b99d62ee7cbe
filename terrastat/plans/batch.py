"""Batch jobs over a folder of stored tables.

Each function takes a session and the folder holding the parquet tables
(``transfer_rows``, ``revised_rows``, ``transfer_lines``, ``register_rows``) and returns a lazy
DataFrame; nothing is collected.  Jobs that store tables return what they stored.
They are thin compositions of the operators, meant as the entry points a
scheduler calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators import legacy as LEG
from terrastat.operators import maturity as M
from terrastat.operators import municipalities as MU
from terrastat.operators import price_index as PI
from terrastat.operators import price_levels as PL
from terrastat.operators import prices as P
from terrastat.operators import quality as Q
from terrastat.operators import release as REL
from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.operators import stats as ST
from terrastat.sources import csv_lines as C
from terrastat.schema import CSV_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, REPORTED_TYPES, TRANSFER_SCHEMA
from terrastat.sources import report_csv as RC
from terrastat.sources.tables import read_table, read_transfers, read_years
from terrastat.session import scratch_path, staged
from terrastat.plans import jobs as J

TRANSFERS = "transfer_rows"
REVISED = "revised_rows"
REGISTER = "register_rows"
LINES = "transfer_lines"
TYPED_SCHEMA = "file_path string, line_no long, source_year int, " + ", ".join(f"{name} {kind}" for name, kind in CSV_COLUMNS)


def _transfers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRANSFERS)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.sale_rows(_transfers(spark, folder))


def sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows with month and cadastral section."""
    return _sales(spark, folder)


def sale_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sale and property type code."""
    return S.sale_type_counts(_sales(spark, folder))


def multitype_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales left out of prices as multi-type."""
    return S.multitype_sales(S.sale_summary(_sales(spark, folder)))


def sale_total_area(spark: SparkSession, folder: str) -> DataFrame:
    """Total built area of each sale kept for pricing."""
    return S.total_area(S.sale_summary(_sales(spark, folder)))


def first_row_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """First row in file order of each sale."""
    return S.first_rows(S.sale_summary(_sales(spark, folder)))


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One priced row per sale."""
    return S.priced_sales(_sales(spark, folder))


def priced_sales_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales under the strict multi-type reading."""
    return S.priced_sales(_sales(spark, folder), strict=True)


def sale_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per file year along the pricing steps."""
    transfers = _transfers(spark, folder)
    return S.sale_funnel(S.sale_summary(S.sale_rows(transfers)), R.transfer_years(transfers))


def sale_pricing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Why each sale does or does not enter the report's prices."""
    return S.pricing_status(S.sale_summary(_sales(spark, folder)), REPORTED_TYPES)


def area_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per level key below the nation."""
    sales = _sales(spark, folder)
    return ST.area_type_stats(sales, staged(S.priced_sales(sales), "priced-sales"))


def national_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """National statistics, every month present."""
    transfers = _transfers(spark, folder)
    sales = S.sale_rows(transfers)
    return ST.national_monthly_stats(sales, staged(S.priced_sales(sales), "priced-sales"), R.transfer_years(transfers))


def department_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per m2 per department, month and type."""
    return ST.department_median_price(staged(S.priced_sales(_sales(spark, folder)), "priced-sales"))


def publish_report(spark: SparkSession, report: DataFrame, out: str) -> DataFrame:
    """Store a report below ``out``: as a table partitioned by period (``table``) and
    as one CSV file (``csv``); returns the stored report."""
    J.store_report(report, f"{out}/table")
    stored = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/table").select(*REPORT_COLUMNS)
    RC.write_report(stored, f"{out}/csv")
    return stored


def monthly_report(spark: SparkSession, folder: str, years: Iterable[int] | None = None, out: str | None = None) -> DataFrame:
    """The monthly report over every file year, or the given ones, stored and written as
    one CSV file below ``out`` (a new folder below the checkpoint folder if not given)."""
    transfers = read_transfers(spark, f"{folder.rstrip('/')}/{TRANSFERS}.parquet", years)
    return publish_report(spark, R.monthly_report(transfers), out or scratch_path(spark, "monthly-report"))


def strict_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report under the strict multi-type reading."""
    return R.monthly_report(_transfers(spark, folder), strict=True)


def approx_median_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report with bounded-sketch medians."""
    return R.monthly_report(_transfers(spark, folder), approximate=True)


def report_long(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report, one row per period, area and type."""
    return R.report_long(R.monthly_report(_transfers(spark, folder)))


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def ingest_csv_lines(spark: SparkSession, folder: str, years: Iterable[int] | None = None, out: str | None = None) -> DataFrame:
    """Typed transfer rows read by header name from raw CSV lines.

    They are written below ``out`` as a table partitioned by file year (``typed``), next to
    the rejected lines (``quarantine``).  A given year without a file is an error.
    """
    out = out or scratch_path(spark, "ingest")
    J.ingest_csv(_csv_lines(spark, folder), f"{out}/typed", f"{out}/quarantine", years)
    return read_years(spark, f"{out}/typed", TYPED_SCHEMA).select(*C.TYPED_COLUMNS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines that cannot be read as data rows, with the reason."""
    return C.quarantined(C.classify_lines(_csv_lines(spark, folder)))


def csv_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file, missing required and extra columns of its header."""
    return C.schema_check(_csv_lines(spark, folder))


def _report_from_lines(spark: SparkSession, lines: DataFrame, out: str, years: Iterable[int] | None = None) -> DataFrame:
    J.ingest_csv(lines, f"{out}/typed", f"{out}/quarantine", years)
    typed = read_years(spark, f"{out}/typed", TYPED_SCHEMA)
    if years is not None:
        typed = typed.where(F.col("source_year").isin([int(y) for y in years]))
    return publish_report(spark, R.monthly_report(typed.withColumn("row_ord", C.file_order(typed))), out)


def report_from_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report computed straight from raw CSV lines: the lines are
    ingested (typed table and quarantine), then the report is stored and
    written as one CSV file."""
    return _report_from_lines(spark, _csv_lines(spark, folder), scratch_path(spark, "csv-report"))


def report_from_csv_files(spark: SparkSession, files: str, out: str, years: Iterable[int] | None = None) -> DataFrame:
    """The monthly report from a folder of raw yearly files (``full_YYYY/*.csv``).

    Below ``out`` this writes the typed rows (``typed``), the rejected lines
    (``quarantine``), the report as a table (``table``) and as one CSV file (``csv``).
    With ``years`` only these file years are read; one without a file is an error.
    """
    return _report_from_lines(spark, C.read_csv_lines(spark, files), out, years)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and blank counts per file year of the report's columns."""
    return Q.column_profile(_transfers(spark, folder))


def geo_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose geographic codes do not nest."""
    return Q.geo_code_mismatches(_transfers(spark, folder))


def repeated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical rows within the transfer files."""
    return Q.repeated_rows(_transfers(spark, folder))


def type_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file year, the label chosen for each type code."""
    return Q.type_dictionary(_transfers(spark, folder))


def type_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Type codes carrying several labels in a file year."""
    return Q.type_label_conflicts(_transfers(spark, folder))


def label_slug_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report column names derived from the chosen labels."""
    return Q.label_slug_columns(Q.type_dictionary(_transfers(spark, folder)))


def off_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dated in another year than their file."""
    return Q.off_year_sales(S.sale_rows(_transfers(spark, folder), extra=["date_mutation"]))


def undated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows that no report period can hold, written to a quarantine table."""
    out = scratch_path(spark, "undated")
    J.write_undated_sale_rows(_transfers(spark, folder), out)
    return read_years(spark, out, "row_ord long, source_year int, id_mutation string, date_mutation string, reason string")


def section_nesting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each municipality's sale rows whose section has another municipality's code."""
    return Q.section_nesting(_sales(spark, folder))


def municipality_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Current and former names and codes of every municipality."""
    return Q.municipality_directory(_transfers(spark, folder))


def sale_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced outside the 1st to 99th percentile of their department, month and type."""
    return P.price_outliers(staged(S.priced_sales(_sales(spark, folder)), "priced"))


def yearly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month median prices of every area and type, against a year earlier."""
    transfers = _transfers(spark, folder)
    return P.yearly_trend(staged(S.priced_sales(S.sale_rows(transfers)), "priced"), R.transfer_years(transfers))


def report_price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and a confidence range of the median for every price of the report."""
    return P.price_ranges(staged(S.priced_sales(_sales(spark, folder)), "priced"))


def report_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """National figures of every month as known 0 to 24 months after its end."""
    transfers = _transfers(spark, folder)
    return M.report_maturity(transfers, R.transfer_years(transfers))


def _register_sales(spark: SparkSession, folder: str, extra: Sequence[str] = ()) -> DataFrame:
    """Priced sales of the regional register, with further columns of their first rows."""
    sales = S.sale_rows(read_table(spark, folder, REGISTER), extra=[c for c in extra if c != "row_ord"])
    return staged(S.priced_sales(sales, extra=extra), "register-sales")


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index per type from parcels of the register sold more than once."""
    return PI.repeat_sales_index(_register_sales(spark, folder, ["id_parcelle", "row_ord"]))


def merged_municipality_prices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Yearly prices of the register's municipalities as they stand today.

    The replaced codes, each with its current code, are written below ``out`` (``codes``)."""
    path = f"{out or scratch_path(spark, 'municipalities')}/codes"
    MU.replaced_codes(read_table(spark, folder, REGISTER)).write.mode("overwrite").parquet(path)
    return MU.merged_prices(_register_sales(spark, folder), spark.read.parquet(path))


def section_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Typical price of every section of the register, leaning on its municipality."""
    latest = read_table(spark, folder, REGISTER).agg(F.max("source_year")).first()[0]
    return PL.section_estimates(_register_sales(spark, folder), latest)


def _revised(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVISED)


def release_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored transfer table after the re-issue replaced the file years it covers,
    each row with its origin."""
    table = scratch_path(spark, "released-transfers")
    J.store_transfers(_transfers(spark, folder).withColumn("origin", F.lit(REL.CURRENT)), table)
    merged = J.apply_release(spark, table, _revised(spark, folder).withColumn("origin", F.lit(REL.REVISED)))
    return merged.select("origin", *TRANSFER_SCHEMA.names)


def release_changed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that the re-issue adds, removes or changes."""
    return REL.changed_sales(_transfers(spark, folder), _revised(spark, folder))


def report_after_release(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly report after the re-issue: only the file years that it covers
    are computed again."""
    current, revised = _transfers(spark, folder), _revised(spark, folder)
    path = scratch_path(spark, "released-report")
    J.store_report(R.monthly_report(current), path)
    J.refresh_report_years(revised, revised.select("source_year").distinct(), path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def report_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report cells that the re-issue changes."""
    return REL.report_release_diff(_transfers(spark, folder), _revised(spark, folder))


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly report as one CSV file below the checkpoint folder and return its lines."""
    out = scratch_path(spark, "report-csv")
    return J.write_report_csv(spark, R.monthly_report(_transfers(spark, folder)), out)


def reference_compatible_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report in its legacy file format (label-derived columns,
    legacy number formats), written below the checkpoint folder; its lines."""
    out = scratch_path(spark, "legacy-report")
    return LEG.write_legacy_report(spark, _transfers(spark, folder), out)


def legacy_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs on which the legacy report job would stop, per file year and cause."""
    return LEG.legacy_failures(_transfers(spark, folder))
