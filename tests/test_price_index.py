import math
import random

import numpy as np
import pytest

from terrastat.operators import price_index, sales
from terrastat.sources.tables import read_table

SALE = "source_year int, month int, code_type_local int, id_parcelle string, row_ord long, prix_m2 double"


def dense_index(rows):
    """Index per type from one equation for each pair of sales, by a dense solver."""
    out = {}
    for code in {r[2] for r in rows}:
        parcels = {}
        for y, m, c, parcel, order, price in sorted(rows, key=lambda r: (r[0], r[1], r[4])):
            if c == code and parcel is not None:
                parcels.setdefault(parcel, []).append((f"{y}-{m:02d}", price))
        pairs = [(a, b) for s in parcels.values() for a, b in zip(s, s[1:]) if a[0] != b[0]]
        months = sorted({m for pair in pairs for m, _ in pair})
        if not months:
            continue
        reached = {months[0]}
        while more := {m for a, b in pairs for m in (a[0], b[0]) if {a[0], b[0]} & reached} - reached:
            reached |= more
        matrix = np.array([[(m == b[0]) - (m == a[0]) for m in months[1:]] for a, b in pairs], float).reshape(len(pairs), -1)
        level, *_ = np.linalg.lstsq(matrix, np.array([math.log(b[1] / a[1]) for a, b in pairs]), rcond=None)
        for m, b in zip(months, [0.0, *level]):
            out[m, code] = (sum(m in (x[0], y[0]) for x, y in pairs), 100 * math.exp(b) if m in reached else None)
    return out


def assert_index(found, expected):
    found = {(r.annee_mois, r.code_type_local): (r.n_pairs, r.prix_index) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (n, index) in expected.items():
        assert found[key] == (n, pytest.approx(index) if index else None), key


def test_index_equals_dense_solver(spark):
    """Many sales of few parcels, some within one month, and months that no chain links."""
    rng = random.Random(2)
    rows = [(rng.choice([2019, 2020]), rng.randint(1, 6), rng.choice([1, 2]), rng.choice([*"abcdefgh", None]), k, rng.uniform(500, 3000)) for k in range(120)]
    rows += [(2020, 11, 2, "z", 900, 100.0), (2020, 12, 2, "z", 901, 200.0), (2020, 9, 4, "y", 902, 100.0), (2020, 9, 4, "y", 903, 200.0)]
    odd = [(2020, 7, 1, "a", 910, 0.0), (2020, 13, 1, "a", 911, 5.0), (2020, 7, 3, "a", 912, 5.0), (2020, None, 1, "a", 913, 5.0)]
    found = price_index.repeat_sales_index(spark.createDataFrame(rows + odd, SALE))
    assert_index(found, dense_index(rows))


def test_register_and_doubled_prices(spark, data_dir):
    """The index of the stored register equals the dense solver; doubling prices changes nothing."""
    rows = sales.sale_rows(read_table(spark, f"{data_dir}/odd", "register_rows"), extra=["id_parcelle"])
    priced = sales.priced_sales(rows, extra=["id_parcelle", "row_ord"])
    kept = priced.where("code_type_local in (1, 2, 4) and month between 1 and 12 and prix_m2 > 0").select(*[c.split()[0] for c in SALE.split(", ")])
    expected = dense_index([tuple(r) for r in kept.collect()])
    assert len(expected) > 50
    assert_index(price_index.repeat_sales_index(priced), expected)
    assert_index(price_index.repeat_sales_index(priced.withColumn("prix_m2", priced.prix_m2 * 2)), expected)


def test_no_repeated_sale(spark):
    assert price_index.repeat_sales_index(spark.createDataFrame([(2020, 1, 1, "a", 1, 5.0)], SALE)).count() == 0
