"""Exact and approximate medians per group, in bounded memory per task.

Spark's ``median``/``percentile`` keep every distinct value of a group in one
aggregation buffer, so one very large group (a national month, a dominant
department) must fit in a single task.  ``median_stats`` uses that only for groups
proven small by a count, and selects the two middle ranks of every larger group
by histogram refinement, the distributed form of a radix select:

1. collapse equal values: one row per (group, value) with its multiplicity,
   aggregated partially before the shuffle, so a value repeated in a third of
   all rows costs one row per partition;
2. bucket the values on a log scale (``COARSE_STEPS`` buckets per octave),
   count per (group, bucket), gather each group's buckets in order (a group
   holds at most the buckets it uses: about ``COARSE_STEPS`` per octave of its
   value range) and find, in one ordered pass, the bucket holding each middle
   rank;
3. order the distinct values of each target bucket and pick the value at the
   rank.  A bucket spans about 1/6000 of a value, so it holds a small share of
   a large group; a bucket holding one distinct value is resolved in step 2.

The bucket function is monotone in the value, so a rank in the histogram is a
rank among the values.  The join of step 3 takes at most two buckets per
group; adaptive execution broadcasts that side when its measured size allows
and shuffles otherwise.

Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.session import staged

COARSE_STEPS = 4096
SMALL_GROUP_LIMIT = 100_000
LARGE_GROUP_BROADCAST_LIMIT = 200_000
APPROX_ACCURACY = 10000

_V, _C, _B, _LO, _HI = "_v", "_c", "_b", "_lo", "_hi"
_N, _CUM = "_n", "_cum"
_WHICH, _RANK = "_which", "_rank"


def value_bucket(v: F.Column) -> F.Column:
    """Monotone log-scale bucket of a finite value: negatives < zero < positives."""
    steps = F.lit(float(COARSE_STEPS))
    positive = F.floor(F.log2(v) * steps) + F.lit(10_000_000)
    negative = -F.floor(F.log2(-v) * steps) - F.lit(10_000_000)
    return F.when(v > 0, positive).when(v == 0, F.lit(0)).otherwise(negative).cast("long")


def _locate_ranks(hist: F.Column, r0: F.Column, r1: F.Column) -> F.Column:
    """One ordered pass over a group's sorted bucket list: the bucket holding
    each of the ranks ``r0`` and ``r1``, the rank local to it, and its bounds."""
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    init = F.struct(
        F.lit(0).cast("long").alias("cum"),
        none_l.alias("b0"), none_l.alias("r0"), none_d.alias("lo0"), none_d.alias("hi0"),
        none_l.alias("b1"), none_l.alias("r1"), none_d.alias("lo1"), none_d.alias("hi1"),
    )

    def step(acc, x):
        upto = acc["cum"] + x["c"]
        hit0 = acc["b0"].isNull() & (upto >= r0)
        hit1 = acc["b1"].isNull() & (upto >= r1)
        return F.struct(
            upto.alias("cum"),
            F.when(hit0, x["b"]).otherwise(acc["b0"]).alias("b0"),
            F.when(hit0, r0 - acc["cum"]).otherwise(acc["r0"]).alias("r0"),
            F.when(hit0, x["lo"]).otherwise(acc["lo0"]).alias("lo0"),
            F.when(hit0, x["hi"]).otherwise(acc["hi0"]).alias("hi0"),
            F.when(hit1, x["b"]).otherwise(acc["b1"]).alias("b1"),
            F.when(hit1, r1 - acc["cum"]).otherwise(acc["r1"]).alias("r1"),
            F.when(hit1, x["lo"]).otherwise(acc["lo1"]).alias("lo1"),
            F.when(hit1, x["hi"]).otherwise(acc["hi1"]).alias("hi1"),
        )

    return F.aggregate(hist, init, step)


def median_stats(df: DataFrame, keys: Sequence[str], value: str, small_group_limit: int = SMALL_GROUP_LIMIT) -> DataFrame:
    """Per group of ``keys``: value count ``n``, mean ``mean`` and exact median
    ``median`` of ``value`` (the middle value, or the midpoint of the two middle
    values for an even count).  Nulls and NaN are ignored; groups without a
    value are absent.

    One aggregation gives every group its count and mean, whatever its size, and
    its stored result also says how the median is found.  Groups of at most
    ``small_group_limit`` values take Spark's exact ``median``, whose buffer then
    holds at most that many values; larger ones take the histogram selection,
    which never holds a group in one task.  Both give the same value.  Without
    large groups the histogram selection is left out of the plan; up to
    ``LARGE_GROUP_BROADCAST_LIMIT`` of them, their keys are broadcast to route the
    rows without a shuffle; beyond that the routing joins shuffle.
    """
    k = list(keys)
    vals = df.select(*k, F.col(value).cast("double").alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))
    totals = staged(vals.groupBy(*k).agg(F.count(F.lit(1)).alias("n"), F.avg(_V).alias("mean")), "group-totals")
    large = totals.where(F.col("n") > small_group_limit).select(*k)
    n_large = large.count()
    if n_large == 0:
        medians = _small_group_medians(vals, k)
    else:
        if n_large <= LARGE_GROUP_BROADCAST_LIMIT:
            large = F.broadcast(large)
        small = _small_group_medians(vals.join(large, k, "left_anti"), k)
        medians = small.unionByName(large_group_medians(vals.join(large, k, "left_semi"), k))
    return totals.join(medians, k).select(*k, "n", "mean", "median")


def _small_group_medians(vals: DataFrame, k: list[str]) -> DataFrame:
    return vals.groupBy(*k).agg(F.median(_V).alias("median"))


def large_group_medians(vals: DataFrame, k: list[str]) -> DataFrame:
    """Exact median per group by histogram selection, for values in column ``_v``."""
    distinct = vals.groupBy(*k, _V).agg(F.count(F.lit(1)).alias(_C)).withColumn(_B, value_bucket(F.col(_V)))

    # Histogram per (group, bucket), then per group its buckets in order.
    hist = distinct.groupBy(*k, _B).agg(
        F.sum(_C).alias(_C),
        F.min(_V).alias(_LO),
        F.max(_V).alias(_HI),
    )
    bucket = F.struct(F.col(_B).alias("b"), F.col(_C).alias("c"), F.col(_LO).alias("lo"), F.col(_HI).alias("hi"))
    groups = hist.groupBy(*k).agg(
        F.sum(_C).alias(_N),
        F.array_sort(F.collect_list(bucket)).alias("_h"),
    )
    r0, r1 = F.expr(f"({_N} + 1) div 2"), F.expr(f"{_N} div 2 + 1")
    located = groups.select(*k, _locate_ranks(F.col("_h"), r0, r1).alias("_t"))

    # A target bucket holding one distinct value answers its rank directly;
    # the others order their distinct values and pick the value at the rank.
    t = F.col("_t")
    open_targets = located.select(
        *k,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias(_WHICH), t["b0"].alias(_B), t["r0"].alias(_RANK), (t["lo0"] < t["hi0"]).alias("_open")),
                F.struct(F.lit(1).alias(_WHICH), t["b1"].alias(_B), t["r1"].alias(_RANK), (t["lo1"] < t["hi1"]).alias("_open")),
            )
        ),
    ).where("_open")
    cells = open_targets.select(*k, _B).distinct()
    inside = distinct.join(cells, k + [_B])
    ordered = Window.partitionBy(*k, _B).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn(_CUM, F.sum(_C).over(ordered))
    picked = (
        inside.join(open_targets, k + [_B])
        .where((F.col(_CUM) - F.col(_C) < F.col(_RANK)) & (F.col(_RANK) <= F.col(_CUM)))
        .groupBy(*k)
        .agg(
            F.max(F.when(F.col(_WHICH) == 0, F.col(_V))).alias("_p0"),
            F.max(F.when(F.col(_WHICH) == 1, F.col(_V))).alias("_p1"),
        )
    )
    v0 = F.coalesce(F.when(t["lo0"] == t["hi0"], t["lo0"]), F.col("_p0"))
    v1 = F.coalesce(F.when(t["lo1"] == t["hi1"], t["lo1"]), F.col("_p1"))
    return located.join(picked, k, "left").select(*k, ((v0 + v1) / F.lit(2.0)).alias("median"))


def approx_median(value: str, accuracy: int = APPROX_ACCURACY) -> F.Column:
    """Approximate median aggregate with a bounded sketch per group.

    The rank error is at most about ``1/accuracy`` of the group size; the result
    is a value of the group, so a one-value group gives that value exactly.
    """
    return F.percentile_approx(F.col(value), F.lit(0.5), F.lit(accuracy))
