"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("transfer_rows", "revised_rows", "transfer_lines", "register_rows", "renumbered_rows")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    """Rows as normalised tuples (nulls as None, floats rounded), sorted."""
    out = [tuple(_cell(v) for v in row) for row in pdf[list(columns)].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of(df.select(*columns).toPandas(), columns)
