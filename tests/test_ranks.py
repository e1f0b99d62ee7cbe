import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastat.operators import ranks as R
from terrastat.operators.ranks import middle, middle_ranks, percentile, percentile_ranks, rank_values


@pytest.mark.parametrize("limit", [0, 40, 100_000])
def test_ranks_of_parts_equal_numpy(spark, limit):
    """Whole groups and overlapping parts of them, small and large, with many equal values."""
    rng = random.Random(limit)
    rows = [(g, m, rng.choice([0.0, -3.5, 7.0, rng.uniform(-9, 9), rng.lognormvariate(5, 2)])) for g in range(8) for m in range(4) for _ in range(g * g)]
    rows += [(1, 0, None), (1, 0, float("nan")), (9, 9, 4.0)]
    parts = {f"n{m}": F.when(F.col("m") <= m, 1).otherwise(0) for m in range(4)} | {"n": F.lit(1)}
    ranks = {n: r for m in range(4) for n, r in middle_ranks(f"median{m}", f"n{m}").items()}
    ranks |= percentile_ranks("p1", "n", 1) | percentile_ranks("p75", "n", 75) | {"third": ("n", lambda n: F.lit(3)), "none": ("n", lambda n: n - n)}
    found = rank_values(spark.createDataFrame(rows, "g int, m int, v double"), ["g"], "v", parts, ranks, limit)
    found = found.select("*", *[middle(f"median{m}").alias(f"median{m}") for m in range(4)], percentile("p1", "n", 1).alias("p1"), percentile("p75", "n", 75).alias("p75")).collect()
    assert {r.g for r in found} == {1, 2, 3, 4, 5, 6, 7, 9}
    for r in found:
        values = {m: np.array([v for g, at, v in rows if g == r.g and at <= m and v is not None and v == v]) for m in (0, 1, 2, 3, 9)}
        for m in range(4):
            assert r[f"n{m}"] == len(values[m])
            assert r[f"median{m}"] == (pytest.approx(np.median(values[m])) if len(values[m]) else None)
        assert (r.p1, r.p75) == pytest.approx(tuple(np.percentile(values[9], [1, 75])))
        assert r.third == (sorted(values[9])[2] if r.n > 2 else None) and r.none is None


def test_more_rows_take_more_tasks(spark, monkeypatch):
    """Tasks are cut by rows, not by bytes: these rows are few bytes once compressed."""
    monkeypatch.setattr(R, "TASK_ROWS", 50)
    rows = spark.range(5000).select((F.col("id") % 1000).alias("g"), (F.col("id") % 7 + F.col("id") % 1000).cast("double").alias("v"))
    found = rank_values(rows, ["g"], "v", {"n": F.lit(1)}, middle_ranks("median", "n"))
    assert found.rdd.getNumPartitions() == 100
    assert found.where("n = 5").count() == 1000
