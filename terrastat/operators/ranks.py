"""Exact values at many ranks of a group, for several overlapping parts of it at once.

A group is put in order once.  Each part of it (the sales known by some date, those of some
twelve months) is a counter that runs along this order, so the value at any rank of any part
is found without copying a row for each part it belongs to.

No task holds a large group.  Groups of up to ``SMALL_GROUP_LIMIT`` rows are ordered whole,
after one shuffle.  Larger ones are counted by buckets of their value first; the counts show
which buckets hold the wanted ranks, and only the different values of those are ordered.
The number of tasks follows that of the rows, so a larger table takes more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.operators.median import LARGE_GROUP_BROADCAST_LIMIT, SMALL_GROUP_LIMIT, value_bucket
from terrastat.session import staged, tasks_for

# Counter that a rank belongs to, and the rank, from 1, as a function of the counter's total.
Rank = tuple[str, Callable[[Column], Column]]

TASK_ROWS = 250_000  # rows with all their counters that one task puts in order

_V, _B = "_value", "_bucket"


def middle_ranks(name: str, counter: str) -> dict[str, Rank]:
    """The two middle ranks of a counter, as ``name_0`` and ``name_1``."""
    return {f"{name}_0": (counter, lambda n: F.floor((n + 1) / 2)), f"{name}_1": (counter, lambda n: F.floor(n / 2) + 1)}


def middle(name: str) -> Column:
    """The median from the values at ``middle_ranks``."""
    return (F.col(f"{name}_0") + F.col(f"{name}_1")) / 2


def percentile_ranks(name: str, counter: str, percent: int) -> dict[str, Rank]:
    """The ranks beside a percentile: position ``(n - 1) * percent / 100``, counted from 0."""
    return {f"{name}_0": (counter, lambda n: F.floor((n - 1) * percent / 100) + 1), f"{name}_1": (counter, lambda n: F.ceil((n - 1) * percent / 100) + 1)}


def percentile(name: str, counter: str, percent: int) -> Column:
    """The percentile, in proportion between the values at ``percentile_ranks``."""
    low, high, at = F.col(f"{name}_0"), F.col(f"{name}_1"), (F.col(counter) - 1) * percent / 100
    return F.when(low == high, low).otherwise(low + (high - low) * (at - F.floor(at)))


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    counters: dict[str, Column],
    ranks: dict[str, Rank],
    small_group_limit: int = SMALL_GROUP_LIMIT,
) -> DataFrame:
    """Per group of ``keys``: the total of each counter and the value at each rank.

    ``counters`` says for each row how often it counts in a part of its group (mostly 0 or 1).
    A rank below 1 or above its counter's total gives null.  Rows without a value are ignored,
    and group keys must not be null.
    """
    k = list(keys)
    rows = df.select(*k, F.col(value).cast("double").alias(_V), *[c.cast("long").alias(name) for name, c in counters.items()])
    rows = rows.where(F.col(_V).isNotNull() & ~F.isnan(_V))
    sizes = staged(rows.groupBy(*k).agg(F.count("*").alias("_n")), "group-sizes")
    is_large = F.col("_n") > small_group_limit
    n_large, in_large, in_small = sizes.agg(F.count_if(is_large), *[F.coalesce(F.sum(F.when(part, F.col("_n"))), F.lit(0)) for part in (is_large, ~is_large)]).first()
    small_tasks, large_tasks = (tasks_for(df.sparkSession, n, TASK_ROWS) for n in (in_small, in_large))
    if not n_large:
        return _small_groups(rows, k, counters, ranks, small_tasks)
    large = sizes.where(is_large).select(*k)
    if n_large <= LARGE_GROUP_BROADCAST_LIMIT:
        large = F.broadcast(large)
    small = _small_groups(rows.join(large, k, "left_anti"), k, counters, ranks, small_tasks)
    return small.unionByName(_large_groups(rows.join(large, k, "left_semi"), k, counters, ranks, large_tasks))


def _running(window: Window, frame: tuple[int, int], names: Sequence[str], suffix: str) -> list[Column]:
    return [F.coalesce(F.sum(name).over(window.rowsBetween(*frame)), F.lit(0)).alias(name + suffix) for name in names]


def _reached(ranks: dict[str, Rank]) -> list[Column]:
    """The first value, in order, up to which a counter reaches each rank."""
    found = []
    for name, (counter, rank) in ranks.items():
        at = rank(F.col(f"{counter}_total"))
        found.append(F.min(F.when((at >= 1) & (F.col(f"{counter}_upto") >= at), F.col(_V))).alias(name))
    return found


def _small_groups(rows: DataFrame, k: list[str], counters: Sequence[str], ranks: dict[str, Rank], tasks: int) -> DataFrame:
    group = Window.partitionBy(*k)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    upto = (Window.unboundedPreceding, Window.currentRow)
    placed = rows.repartition(tasks, *k).select("*", *_running(group, whole, counters, "_total"), *_running(group.orderBy(_V), upto, counters, "_upto"))
    return placed.groupBy(*k).agg(*[F.max(f"{name}_total").alias(name) for name in counters], *_reached(ranks))


def _large_groups(rows: DataFrame, k: list[str], counters: Sequence[str], ranks: dict[str, Rank], tasks: int) -> DataFrame:
    # Equal values are added up before the shuffle: one of them may fill a third of a group.
    values = rows.groupBy(*k, value_bucket(F.col(_V)).alias(_B), _V).agg(*[F.sum(name).alias(name) for name in counters])
    values = staged(values, "values")
    group = Window.partitionBy(*k)
    buckets = values.repartition(tasks, *k, _B).groupBy(*k, _B).agg(*[F.sum(name).alias(name) for name in counters])
    buckets = buckets.select(
        "*",
        *_running(group, (Window.unboundedPreceding, Window.unboundedFollowing), counters, "_total"),
        *_running(group.orderBy(_B), (Window.unboundedPreceding, -1), counters, "_before"),
    )
    buckets = staged(buckets, "buckets")
    totals = buckets.groupBy(*k).agg(*[F.max(f"{name}_total").alias(name) for name in counters])

    def holds(counter: str, rank: Callable[[Column], Column]) -> Column:
        at = rank(F.col(f"{counter}_total"))
        return (F.col(f"{counter}_before") < at) & (at <= F.col(f"{counter}_before") + F.col(counter))

    wanted = F.lit(False)
    for counter, rank in ranks.values():
        wanted |= holds(counter, rank)
    inside = values.join(buckets.where(wanted).drop(*counters), [*k, _B])
    order = Window.partitionBy(*k, _B).orderBy(_V)
    inside = inside.select("*", *_running(order, (Window.unboundedPreceding, Window.currentRow), counters, "_inside"))
    inside = inside.select("*", *[(F.col(f"{name}_before") + F.col(f"{name}_inside")).alias(f"{name}_upto") for name in counters])
    return totals.join(inside.groupBy(*k).agg(*_reached(ranks)), k, "left")
