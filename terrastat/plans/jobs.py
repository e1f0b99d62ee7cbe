"""Jobs that write tables: ingestion, quarantines, re-issues and the report file.

Every job writes with Spark's commit protocol, so a failed task or a lost
executor leaves no partial output, and a rerun gives the same result: a job
replaces the partitions of all file years that it covers, also those that come
out empty, and leaves the others.
Output paths are arguments; no job deletes a path it did not create.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators import quality as Q
from terrastat.operators import release as REL
from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.sources import csv_lines as C
from terrastat.session import staged
from terrastat.sources import report_csv as RC


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _replace_years(df: DataFrame, path: str, years: Iterable[int | None]) -> None:
    """Replace the partitions of ``years`` in the table at ``path`` by the rows of ``df``.

    A dynamic overwrite leaves the partition of a year without new rows as it was,
    so such a year gets an empty file instead.  ``df`` is read twice, the second time only
    for its file years.
    """
    _overwrite_partitions(df, path, "source_year")
    filled = {r[0] for r in df.select("source_year").distinct().collect()}
    for year in sorted(set(years) - filled, key=str):
        folder = f"{path.rstrip('/')}/source_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
        df.drop("source_year").limit(0).coalesce(1).write.mode("overwrite").parquet(folder)


def file_years(df: DataFrame) -> list[int | None]:
    """The file years of a table (few); of an empty table, the null year."""
    return [r[0] for r in df.select("source_year").distinct().collect()] or [None]


def require_years(lines: DataFrame, years: Iterable[int]) -> None:
    """Fail when a requested file year has no raw file."""
    wanted = sorted({int(y) for y in years})
    present = {r[0] for r in lines.select(C.file_year("file_path")).distinct().collect()}
    missing = [y for y in wanted if y not in present]
    if missing:
        raise FileNotFoundError(f"no raw file for the file years {missing}")


def ingest_csv(
    lines: DataFrame,
    typed_path: str,
    quarantine_path: str,
    years: Iterable[int] | None = None,
) -> None:
    """Read raw CSV lines into a typed table partitioned by ``source_year`` and a
    quarantine of rejected lines; a requested year without a file is an error.

    The lines are parsed once and stored; both outputs are written from there.
    Ingesting a year again replaces all its rows in both tables.
    """
    if years is not None:
        require_years(lines, years)
        lines = lines.where(C.file_year("file_path").isin([int(y) for y in years]))
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = staged(C.classify_lines(lines).withColumn("line", rejected_text), "parsed-lines")
    covered = file_years(lines.select(C.file_year("file_path").alias("source_year")))
    _replace_years(C.typed_rows(parsed), typed_path, covered)
    _replace_years(C.quarantined(parsed).withColumn("source_year", C.file_year("file_path")), quarantine_path, covered)


def write_undated_sale_rows(transfers: DataFrame, path: str) -> None:
    """Write the sale rows that no report period can hold to a quarantine table."""
    undated = Q.undated_sale_rows(S.sale_rows(transfers, extra=["date_mutation"]))
    _replace_years(undated, path, file_years(transfers))


def store_transfers(transfers: DataFrame, path: str) -> None:
    """Store a transfer table partitioned by file year."""
    _overwrite_partitions(transfers, path, "source_year")


def apply_release(spark: SparkSession, table_path: str, revised: DataFrame) -> DataFrame:
    """Apply a re-issue to a stored transfer table partitioned by ``source_year``.

    Only the covered years' partitions are rewritten, each replaced whole by the
    re-issued rows; other years stay untouched.  Applying the same re-issue
    again gives the same table.  Returns the stored table.
    """
    _overwrite_partitions(revised, table_path, "source_year")
    return spark.read.parquet(table_path)


def store_report(report: DataFrame, path: str) -> None:
    """Store a report partitioned by period (replacing only its periods).

    Rows are first clustered by period, so a period is one file instead of one
    per writing task; adaptive execution splits a period that is too large."""
    _overwrite_partitions(report.hint("rebalance", "annee_mois"), path, "annee_mois")


def refresh_report_years(transfers_after: DataFrame, years: DataFrame, report_path: str) -> None:
    """Recompute the stored report's rows of the file years in ``years`` only.

    Every file year has national rows in all twelve months, so rewriting the
    periods of those years replaces their whole content; area-months that no
    longer qualify disappear and the other years' periods stay untouched.
    """
    report = R.monthly_report(REL.in_years(transfers_after, years))
    store_report(report, report_path)


def write_report_csv(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as one CSV file in ``folder`` and return its numbered lines."""
    RC.write_report(report, folder)
    return RC.report_csv_lines(spark, folder)
