"""Every query that has a reference SQL statement returns what DuckDB returns."""

import os

import pytest
from helpers import duck, rows_of, spark_rows

from terrastat.operators.reference_sql import reference_sql, reference_sql_names
from terrastat.plans import batch

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    df = getattr(batch, name)(spark, folder)
    expected = duck(folder).execute(reference_sql(name)).df()
    assert rows_of(expected, df.columns) == spark_rows(df)


def test_every_reference_statement_has_a_query():
    assert all(hasattr(batch, n) for n in NAMES)
    assert "monthly_report" in NAMES and "priced_sales" in NAMES
