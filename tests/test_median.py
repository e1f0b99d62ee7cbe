"""The bounded-memory exact median equals numpy's median on awkward inputs."""

import numpy as np
from pyspark.sql import functions as F

from terrastat.operators.median import median_stats, value_bucket


def _check(spark, groups):
    for limit in (0, 3, 100_000):
        _check_with_limit(spark, groups, limit)


def _check_with_limit(spark, groups, limit):
    """Limit 0 sends every group through the histogram selection; 3 mixes both routes."""
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.mean, r.median) for r in median_stats(df, ["g"], "v", small_group_limit=limit).collect()}
    assert set(got) == {g for g, values in groups.items() if len(values)}
    for g, values in groups.items():
        arr = np.array(values, dtype=float)
        n, mean, median = got[g]
        assert n == len(arr)
        assert abs(mean - arr.mean()) <= 1e-9 * max(1.0, abs(arr.mean()))
        assert median == np.median(arr), (g, median, np.median(arr))


def test_count_mean_and_median_do_not_depend_on_the_limit(spark):
    # 0.1 added ten times is not 0.1 * 10.
    rows = [(g, v) for g, n in (("a", 10), ("b", 3), ("c", 1001)) for v in [0.1] * n + [0.7]]
    df = spark.createDataFrame(rows, "g string, v double").coalesce(1)
    results = [sorted(map(tuple, median_stats(df, ["g"], "v", small_group_limit=limit).collect())) for limit in (0, 3, 100_000)]
    assert results[0] == results[1] == results[2]


def test_small_groups_even_and_odd(spark):
    _check(spark, {"one": [5.0], "two": [1000.0, 2000.0], "three": [3.0, 1.0, 2.0], "dup": [7.0, 7.0, 7.0, 7.0]})


def test_zero_negative_and_spread_values(spark):
    _check(
        spark,
        {
            "signs": [-5.0, -1e-9, 0.0, 0.0, 1e-12, 3.0, 1e300],
            "zeros": [0.0, 0.0, 0.0],
            "close": [2500.5, 2500.5000000001, 2500.4999999999, 2501.5],
        },
    )


def test_random_groups_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    groups = {}
    for i in range(12):
        n = int(rng.integers(1, 400))
        values = list(np.round(rng.lognormal(8, 1, n), 2))
        if i % 3 == 0:
            values += [3000.0] * int(rng.integers(1, 500))  # one value repeated many times
        groups[f"g{i}"] = values
    _check(spark, groups)


def test_many_values_in_one_bucket(spark):
    # Values closer together than one bucket width, so the last step orders them.
    base = 4096.0
    values = [base + i * 1e-6 for i in range(301)]
    _check(spark, {"dense": values, "dense_even": values[:-1]})


def test_bucket_is_monotone(spark):
    values = sorted([-1e10, -3.5, -1.0, -0.25, 0.0, 1e-300, 0.5, 1.0, 1.0000001, 2.0, 2500.5, 1e10])
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r[0] for r in df.select(value_bucket(F.col("v"))).collect()]
    assert buckets == sorted(buckets)


def test_nulls_and_nan_are_ignored(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", float("nan")), ("a", 3.0), ("b", None)], "g string, v double")
    for limit in (0, 100_000):
        got = {r.g: (r.n, r.median) for r in median_stats(df, ["g"], "v", small_group_limit=limit).collect()}
        assert got == {"a": (2, 2.0)}
