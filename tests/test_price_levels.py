import math

import numpy as np
from pyspark.sql import functions as F

from terrastat.operators import price_levels, sales
from terrastat.sources.tables import read_table

SALE = "source_year int, month int, code_section string, code_type_local int, type_local string, prix_m2 double"


def test_held_out_errors(spark, data_dir):
    """Estimates from the years before come closer to the last year's prices than the plain
    medians of sections or of municipalities, and do not depend on those prices."""
    rows = read_table(spark, f"{data_dir}/sf0.1", "register_rows")
    priced = sales.priced_sales(sales.sale_rows(rows)).cache()
    found = price_levels.section_estimates(priced, 2022).toPandas().set_index(["code_section", "code_type_local"])
    last = priced.where("source_year = 2022 and month between 1 and 12 and prix_m2 > 0 and type_local is not null").toPandas()
    known = priced.where("source_year < 2022 and month between 1 and 12 and prix_m2 > 0 and type_local is not null and code_section is not null").toPandas()
    known["commune"] = known.code_section.str[:5]
    around = known.groupby(["commune", "code_type_local"]).prix_m2.median()
    last = last.join(found, on=["code_section", "code_type_local"], how="inner")
    assert len(last) > 1000

    def error(figure):
        return np.abs(np.log(np.asarray(figure) / last.prix_m2)).mean()

    municipality = [around[s[:5], c] for s, c in zip(last.code_section, last.code_type_local)]
    assert error(last.prix_m2_estime) < 0.97 * min(error(last.med_prix_m2), error(municipality))

    changed = priced.withColumn("prix_m2", F.when(F.col("source_year") == 2022, 1.0).otherwise(F.col("prix_m2")))
    again = price_levels.section_estimates(changed, 2022).toPandas().set_index(["code_section", "code_type_local"])
    assert np.allclose(found.prix_m2_estime, again.prix_m2_estime.reindex(found.index))
    priced.unpersist()


def test_sections_with_more_sales_lean_less(spark):
    """Two made-up municipalities: sections at 1000 and 2000, one of them with a single sale."""
    rows = [(2020, 1, f"0100{c}000A{s}", 1, "Maison", p * f) for c in "12" for s, p, n in (("A", 1000.0, 9), ("B", 2000.0, 9), ("C", 2000.0, 1)) for f in (0.9, 1.0, 1.1) * (n // 3) or (1.0,)]
    found = {r.code_section: r for r in price_levels.section_estimates(spark.createDataFrame(rows, SALE), 2021).collect()}
    a, b, c = (found[f"01001000A{s}"] for s in "ABC")
    assert (a.n_priced, a.med_prix_m2, c.n_priced, c.med_prix_m2) == (9, 1000.0, 1, 2000.0)
    assert 1000.0 <= a.prix_m2_estime < 1100.0
    assert abs(math.log(b.prix_m2_estime / 2000)) <= abs(math.log(c.prix_m2_estime / 2000)) < 0.3


def test_nothing_known(spark):
    one = spark.createDataFrame([(2020, 1, "01001000AA", 1, "Maison", 10.0)], SALE)
    assert price_levels.section_estimates(one, 2020).count() == 0
    assert price_levels.section_estimates(one.limit(0), None).count() == 0
    assert abs(price_levels.section_estimates(one, 2021).first().prix_m2_estime - 10.0) < 1e-9
