"""Re-issues of yearly files.

A re-issue replaces whole file years: every row of a covered year comes from the
re-issue, every other year stays as it was.  The covered years are the distinct
file years of the re-issue, a table bounded by the number of calendar years, so
it is broadcast and the year tests never shuffle the transfer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.operators.report import monthly_report
from terrastat.schema import REPORT_KEY, STAT_COLUMNS

CURRENT, REVISED = "current", "revised"


def covered_years(revised: DataFrame) -> DataFrame:
    """File years that a re-issue covers (bounded by the number of years)."""
    return F.broadcast(revised.select("source_year").distinct())


def in_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Rows of ``df`` whose file year is in ``years``."""
    return df.join(years, "source_year", "left_semi")


def outside_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Rows of ``df`` whose file year is not in ``years``."""
    return df.join(years, "source_year", "left_anti")


def release_merge(current: DataFrame, revised: DataFrame) -> DataFrame:
    """Transfer rows after the re-issue, tagged with their origin."""
    years = covered_years(revised)
    kept = outside_years(current, years).select(F.lit(CURRENT).alias("origin"), *current.columns)
    new = revised.select(F.lit(REVISED).alias("origin"), *revised.columns)
    return kept.unionByName(new)


def changed_sales(current: DataFrame, revised: DataFrame, ignore=("row_ord", "loaded_at")) -> DataFrame:
    """Sales of the covered years that the re-issue adds, removes or changes.

    A sale's rows are compared as multisets of all columns but ``ignore``,
    null equal to null: the two tables are stacked with a side marker and
    counted per distinct row (grouping treats nulls as equal), then per sale.
    Both steps aggregate partially, so a sale of many identical rows costs one
    row per partition.
    """
    years = covered_years(revised)
    cols = [c for c in current.columns if c not in ignore]
    old = in_years(current, years).where(F.col("id_mutation").isNotNull())
    new = revised.where(F.col("id_mutation").isNotNull())
    stacked = old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_row = stacked.groupBy(*cols).agg(F.sum("_old").alias("_o"), F.sum("_new").alias("_n"))
    per_sale = per_row.groupBy("source_year", "id_mutation").agg(
        F.sum("_o").cast("long").alias("n_old"),
        F.sum("_n").cast("long").alias("n_new"),
        F.max((F.col("_o") != F.col("_n")).cast("int")).alias("_differs"),
    )
    change = (
        F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").when(F.col("_differs") == 1, "changed")
    )
    return per_sale.select("source_year", "id_mutation", change.alias("change"), "n_old", "n_new").where(
        F.col("change").isNotNull()
    )


def report_after_release(current: DataFrame, revised: DataFrame, **options) -> DataFrame:
    """The monthly report over the transfer rows after the re-issue."""
    merged = release_merge(current, revised).drop("origin")
    return monthly_report(merged, **options)


def report_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells that differ between two reports: changed, added or removed values.

    The reports are joined row by row; only then do their cells become rows.
    """
    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*REPORT_KEY, F.struct(*[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS]).alias(name))

    both = side(old, "old").join(side(new, "new"), list(REPORT_KEY), "full")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in STAT_COLUMNS]
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    change = (
        F.when(in_old & in_new & ~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
        .when(~in_old & F.col("new_value").isNotNull(), "added")
        .when(~in_new & F.col("old_value").isNotNull(), "removed")
    )
    return (
        both.select(*REPORT_KEY, "old", "new", F.inline(F.array(*cells)))
        .select(*REPORT_KEY, "column_name", change.alias("change"), "old_value", "new_value")
        .where(F.col("change").isNotNull())
    )


def report_release_diff(current: DataFrame, revised: DataFrame, **options) -> DataFrame:
    """Report cells that the re-issue changes.

    Years the re-issue does not cover give identical rows in both reports, so
    only the covered years are computed on each side.
    """
    years = covered_years(revised)
    old = monthly_report(in_years(current, years), **options)
    new = monthly_report(revised, **options)
    return report_diff(old, new)
