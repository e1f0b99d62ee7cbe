"""The report as one UTF-8 CSV file, and text files read back as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.report import report_sort_keys
from terrastat.schema import REPORT_COLUMNS
from terrastat.sources.text import numbered_lines


def whole_number(value: F.Column) -> F.Column:
    """Digits of a whole number of any size, never in scientific notation."""
    short = F.abs(value) < 1e18
    return F.when(short, F.when(short, value).cast("long").cast("string")).when(value.isNotNull(), F.format_string("%.0f", value.cast("double")))


def report_for_csv(report: DataFrame) -> DataFrame:
    """Report columns in file order, statistics as whole numbers (``12000000``, never ``1.2E7``)."""
    cols = []
    for name in REPORT_COLUMNS:
        if name.startswith(("nb_", "moy_", "med_")):
            cols.append(whole_number(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return report.select(*cols)


def write_report(report: DataFrame, folder: str) -> None:
    """Write the report as one CSV file with a header into ``folder``, in report order.

    The output is one file, so one task writes it: the report (one row per
    area-month, far smaller than the input) is moved to a single partition and
    sorted there by an external, spilling sort.  The folder is created when
    missing; existing files are never removed, so ``folder`` should be new or
    empty.
    """
    keys = [k.alias(f"_k{i}") for i, k in enumerate(report_sort_keys())]
    ordered = report_for_csv(report.select("*", *keys).repartition(1).sortWithinPartitions("_k0", "_k1", "_k2"))
    (
        ordered.write.mode("append")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(folder)
    )


def report_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the report file written in ``folder``."""
    lines = numbered_lines(spark, f"{folder.rstrip('/')}/*.csv")
    return lines.select("line_no", "line")
