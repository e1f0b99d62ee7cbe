"""Laws that tie the queries together, on the odd tables (nulls, repeats)."""

import os

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from terrastat.plans import batch


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_strict_pricing_is_a_subset_with_equal_values(spark, folder):
    default = batch.priced_sales(spark, folder)
    strict = batch.priced_sales_strict(spark, folder)
    assert strict.exceptAll(default).count() == 0
    assert strict.count() < default.count()


def test_department_median_equals_area_statistics(spark, folder):
    dept = batch.department_median_price(spark, folder)
    area = batch.area_type_stats(spark, folder).where(F.col("echelle_geo") == "departement")
    mismatched = dept.alias("d").join(
        area.alias("a"),
        (F.col("d.source_year") == F.col("a.source_year"))
        & (F.col("d.month") == F.col("a.month"))
        & (F.col("d.code_departement") == F.col("a.code_geo"))
        & (F.col("d.code_type_local") == F.col("a.code_type_local")),
        "left",
    ).where(~F.col("d.med_prix_m2").eqNullSafe(F.col("a.med_prix_m2")))
    assert mismatched.count() == 0


def test_reported_status_matches_nationally_priced_sales(spark, folder):
    status = batch.sale_pricing_status(spark, folder).where(F.col("status") == "reported").select("source_year", "id_mutation")
    priced = batch.priced_sales(spark, folder).where(F.col("code_type_local").isin(1, 2, 4) & F.col("month").between(1, 12))
    assert spark_rows(status) == spark_rows(priced.select("source_year", "id_mutation"))


def test_funnel_matches_its_parts(spark, folder):
    funnel = {r.source_year: r for r in batch.sale_funnel(spark, folder).collect()}
    rows = batch.sale_rows(spark, folder).groupBy("source_year").count().collect()
    firsts = batch.first_row_per_sale(spark, folder).groupBy("source_year").count().collect()
    for r in rows:
        assert funnel[r.source_year].n_sale_rows == r["count"]
    for r in firsts:
        assert funnel[r.source_year].n_first_rows == r["count"]


def test_report_long_has_three_rows_per_report_row(spark, folder):
    assert batch.report_long(spark, folder).count() == 3 * batch.monthly_report(spark, folder).count()


def test_twelve_national_rows_per_year_and_unique_keys(spark, folder):
    report = batch.monthly_report(spark, folder)
    national = report.where(F.col("echelle_geo") == "nation").groupBy(F.substring("annee_mois", 1, 4)).count().collect()
    assert {r["count"] for r in national} == {12}
    assert report.select("annee_mois", "echelle_geo", "code_geo").distinct().count() == report.count()
