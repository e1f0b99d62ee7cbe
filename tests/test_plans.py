"""Physical plans: no Python in the hot path, pushdown to the scan, bounded broadcasts."""

import os

from terrastat.operators import release as REL
from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.plans import batch
from terrastat.schema import REPORT_SCHEMA
from terrastat.sources import csv_lines as C
from terrastat.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_run_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    transfers, lines = read_table(spark, folder, "transfer_rows"), read_table(spark, folder, "transfer_lines")
    plans = {
        "report": R.monthly_report(transfers),
        "pricing": S.priced_sales(S.sale_rows(transfers)),
        "lines": C.typed_rows(C.classify_lines(lines)),
        "changes": batch.release_changed_sales(spark, folder),
        "profile": batch.column_profile(spark, folder),
    }
    for name, df in plans.items():
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text, name


def test_pricing_shuffles_sale_rows_once(spark, data_dir):
    transfers = read_table(spark, os.path.join(data_dir, "sf0.001"), "transfer_rows")
    text = plan_text(S.priced_sales(S.sale_rows(transfers)))
    assert text.count("Exchange hashpartitioning") == 1


def test_raw_lines_are_not_shuffled_by_file(spark, data_dir):
    """The lines are many, and their headers a small stored table that is sent to them."""
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "transfer_lines")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # far below the lines
    try:
        text = plan_text(C.classify_lines(lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_release_diff_joins_rows_before_cells(spark, data_dir):
    report = spark.createDataFrame([], REPORT_SCHEMA)
    text = plan_text(REL.report_diff(report, report))
    assert text.index("Generate") < text.index("Join")  # the plan is printed from its end


def test_sale_filter_and_columns_reach_the_scan(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.001"), "transfer_rows")
    text = plan_text(S.priced_sales(S.sale_rows(t)))
    assert "PushedFilters: [In(nature_mutation" in text
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    for unused in ("nom_commune", "code_postal", "loaded_at", "surface_terrain"):
        assert unused not in scan


def test_year_tables_are_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    current, revised = read_table(spark, folder, "transfer_rows"), read_table(spark, folder, "revised_rows")
    text = plan_text(REL.release_merge(current, revised))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
