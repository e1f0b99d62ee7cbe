"""Re-issues replace whole file years, and only those."""

import os

from helpers import spark_rows
from pyspark.sql import functions as F

from terrastat.operators import release as REL
from terrastat.operators import report as R
from terrastat.plans import jobs as J
from terrastat.schema import REPORT_SCHEMA, STAT_COLUMNS
from terrastat.sources.tables import read_table


def tables(spark, data_dir, scale="sf0.001"):
    folder = os.path.join(data_dir, scale)
    return read_table(spark, folder, "transfer_rows"), read_table(spark, folder, "revised_rows")


def cells(report):
    """One row per statistic of each report row."""
    stats = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in STAT_COLUMNS]
    return report.select("annee_mois", "echelle_geo", "code_geo", F.inline(F.array(*stats)))


def test_merge_replaces_covered_years_whole(spark, data_dir):
    current, revised = tables(spark, data_dir)
    merged = REL.release_merge(current, revised)
    covered = {r[0] for r in revised.select("source_year").distinct().collect()}
    by_origin = {(r.origin, r.source_year) for r in merged.select("origin", "source_year").distinct().collect()}
    assert all(o == "revised" for o, y in by_origin if y in covered)
    assert all(o == "current" for o, y in by_origin if y not in covered)
    assert merged.count() == current.where(~F.col("source_year").isin(sorted(covered))).count() + revised.count()
    again = REL.release_merge(merged.drop("origin"), revised)
    assert spark_rows(again.drop("origin")) == spark_rows(merged.drop("origin"))


def test_apply_release_to_stored_table_is_idempotent(spark, data_dir, workdir):
    current, revised = tables(spark, data_dir)
    path = os.path.join(workdir, "transfers")
    J.store_transfers(current, path)
    before = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("source_year").count().collect()}
    J.apply_release(spark, path, revised)
    first = spark_rows(spark.read.parquet(path))
    J.apply_release(spark, path, revised)
    stored = spark.read.parquet(path)
    assert spark_rows(stored) == first
    after = {r[0]: r[1] for r in stored.groupBy("source_year").count().collect()}
    revised_counts = {r[0]: r[1] for r in revised.groupBy("source_year").count().collect()}
    for year, n in after.items():
        assert n == revised_counts.get(year, before[year])


def test_report_after_release_keeps_uncovered_years(spark, data_dir):
    current, revised = tables(spark, data_dir)
    covered = sorted(r[0] for r in revised.select("source_year").distinct().collect())
    old = R.monthly_report(current)
    new = REL.report_after_release(current, revised)
    in_covered = F.substring("annee_mois", 1, 4).cast("int").isin(covered)
    assert spark_rows(old.where(~in_covered)) == spark_rows(new.where(~in_covered))
    assert spark_rows(new.where(in_covered)) == spark_rows(R.monthly_report(revised))


def test_report_diff_covers_exactly_the_changed_cells(spark, data_dir):
    current, revised = tables(spark, data_dir)
    diff = REL.report_release_diff(current, revised)
    old = cells(R.monthly_report(current))
    new = cells(REL.report_after_release(current, revised))
    key = ["annee_mois", "echelle_geo", "code_geo", "column_name"]
    joined = old.alias("o").join(new.alias("n"), key, "full")
    differs = joined.where(~F.col("o.value").eqNullSafe(F.col("n.value")))
    assert diff.count() == differs.count()
    assert diff.where(F.col("change") == "changed").where(F.col("old_value").eqNullSafe(F.col("new_value"))).count() == 0


def test_refresh_report_rewrites_only_covered_periods(spark, data_dir, workdir):
    current, revised = tables(spark, data_dir)
    path = os.path.join(workdir, "report")
    J.store_report(R.monthly_report(current), path)
    years = revised.select("source_year").distinct()
    merged = REL.release_merge(current, revised).drop("origin")
    J.refresh_report_years(merged, years, path)
    J.refresh_report_years(merged, years, path)
    stored = spark.read.schema(REPORT_SCHEMA).parquet(path)
    assert spark_rows(stored) == spark_rows(REL.report_after_release(current, revised))


def test_changed_sales_classification(spark):
    cols = "row_ord long, source_year int, id_mutation string, valeur_fonciere double, loaded_at string"
    old = spark.createDataFrame(
        [(1, 2021, "a", 1.0, "x"), (2, 2021, "b", 2.0, "x"), (3, 2021, "c", 3.0, "x"), (4, 2021, "c", 3.0, "x"), (5, 2020, "z", 1.0, "x")],
        cols,
    )
    new = spark.createDataFrame(
        [(1, 2021, "a", 1.0, "y"), (2, 2021, "b", 2.5, "y"), (3, 2021, "c", 3.0, "y"), (4, 2021, "d", None, "y")],
        cols,
    )
    got = {(r.id_mutation, r.change, r.n_old, r.n_new) for r in REL.changed_sales(old, new).collect()}
    assert got == {("b", "changed", 1, 1), ("c", "changed", 2, 1), ("d", "added", 0, 1)}
