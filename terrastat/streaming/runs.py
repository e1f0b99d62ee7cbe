"""A table that a stream adds to, of which each batch reads only a few files.

Every batch is stored as a run of its own.  Whenever ten runs of one size stand in a row, they
are merged into one, ten of these again, and so on, so after a million batches a reader opens at
most 54 runs, and each row has been rewritten six times.

A merged run counts once its ``_SUCCESS`` marker is there, which Spark writes last; until then the
runs it is made of are read.  A crash at any point therefore loses nothing and counts nothing
twice, and a batch that runs again replaces its own run by the same rows.  Runs that a merged one
stands for are left in place; clear them with the store, or by age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WIDTH = 10  # runs that are merged into one


@dataclass
class RunStore:
    """Rows of ``schema`` below ``path``, partitioned by ``partitions``.

    ``merge`` makes the rows of one run from those of several, for example by adding up partial
    results; it must not matter in which steps rows are merged.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    width: int = WIDTH

    def _run(self, first: int, last: int) -> str:
        return f"{self.path}/run={first}-{last}"

    def _complete(self, run: str) -> bool:
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{run}/_SUCCESS")
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def _cover(self, first: int, last: int) -> list[str]:
        """The fewest complete runs that hold the batches ``first`` to ``last``."""
        runs = []
        while first <= last:
            size = 1
            while first % (size * self.width) == 0 and first + size * self.width - 1 <= last:
                size *= self.width
            while size > 1 and not self._complete(self._run(first, first + size - 1)):
                size //= self.width
            runs.append(self._run(first, first + size - 1))
            first += size
        return runs

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*runs)
        return rows.select(*self.spark.createDataFrame([], self.schema).columns)

    def _write(self, rows: DataFrame, run: str) -> None:
        # One file for each partition instead of one for each task; large ones are split.
        placed = rows.hint("rebalance", *self.partitions)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*self.partitions).parquet(run)

    def last(self) -> int:
        """Number of the last stored batch, -1 if there is none."""
        stored = lambda batch_id: self._complete(self._run(batch_id, batch_id))
        low, step = -1, 1
        while stored(low + step):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            if stored(low + step):
                low += step
        return low

    def read(self, last: int | None = None) -> DataFrame:
        """All rows of the batches up to ``last`` (all if not given), not merged with each other."""
        return self._read(self._cover(0, self.last() if last is None else last))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, and merge the runs that it completes."""
        self._write(rows, self._run(batch_id, batch_id))
        size = self.width
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            merged = self._run(first, batch_id)
            if not self._complete(merged):
                self._write(self.merge(self._read(self._cover(first, batch_id))), merged)
            size *= self.width
