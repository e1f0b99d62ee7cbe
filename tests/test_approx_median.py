"""The approximate-median report keeps rows, counts and means exact and its
medians within the rank bounds [ceil(0.49 n), ceil(0.51 n)]."""

import math
import os

from helpers import spark_rows
from pyspark.sql import functions as F

from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.operators.stats import expand_levels
from terrastat.schema import TYPE_SLUGS
from terrastat.sources.tables import read_table


def test_approx_medians_within_rank_bounds(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.01"), "transfer_rows")
    exact = R.monthly_report(t)
    approx = R.monthly_report(t, approximate=True)
    non_median = [c for c in exact.columns if not c.startswith("med_")]
    assert spark_rows(exact.select(*non_median)) == spark_rows(approx.select(*non_median))

    rows = expand_levels(S.priced_sales(S.sale_rows(t)), ["prix_m2"])
    values = {}
    for r in rows.collect():
        key = (f"{r.source_year:04d}-{r.month:02d}", r.echelle_geo, r.code_geo, r.code_type_local)
        values.setdefault(key, []).append(r.prix_m2)
    cells = approx.select("annee_mois", "echelle_geo", "code_geo", *[F.col(f"med_prix_m2_{s}").alias(str(c)) for c, s in TYPE_SLUGS.items()])
    checked = 0
    for r in cells.collect():
        for code in TYPE_SLUGS:
            cell = r[str(code)]
            vals = sorted(values.get((r.annee_mois, r.echelle_geo, r.code_geo, code), []))
            if not vals:
                assert cell is None
                continue
            n = len(vals)
            lo = vals[max(1, math.ceil(0.49 * n)) - 1]
            hi = vals[max(1, math.ceil(0.51 * n)) - 1]
            assert cell == int(cell) and math.floor(lo) <= cell <= math.ceil(hi), (r, code, lo, hi)
            checked += 1
    assert checked > 1000
