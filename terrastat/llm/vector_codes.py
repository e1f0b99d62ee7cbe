"""Short codes for vectors, by one learned codebook for each part of a vector.

Components become whole numbers, so every step is exact and the same on any cluster.  A batch
needs few different numbers in each dimension: the squared differences of each of them to all
codebook entries are tabulated once, and the distances of all parts are then sums of table
rows.  Each round of learning adds up the parts of every entry inside the tasks; only these
sums, at most one row for each entry, leave them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.session import staged

ROWS = 4096  # vectors that are compared at a time
LARGEST = 1 << 26  # numbers up to here have distances and sums within 64 bits


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``values`` to each row of ``entries``.

    Both hold whole numbers with one column for each dimension.
    """
    low, high = min(values.min(), entries.min()), max(values.max(), entries.max())
    kind = np.int32 if (int(high) - int(low)) ** 2 * values.shape[1] < 1 << 31 else np.int64
    total = np.zeros((len(values), len(entries)), kind)
    for column, entry in zip(values.T, entries.T):
        distinct, code = np.unique(column, return_inverse=True)
        total += ((distinct[:, None] - entry) ** 2).astype(kind)[code]
    return total


def nearest(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the nearest entry of every part's codebook (the first of equally near
    ones), and its squared distance."""
    codes, errors = np.empty((2, len(values), len(books)), np.int64)
    width = books.shape[2]
    for lo in range(0, len(values), ROWS):
        for part, book in enumerate(books):
            far = distances(values[lo : lo + ROWS, part * width : (part + 1) * width], book)
            best = far.argmin(axis=1)
            codes[lo : lo + ROWS, part], errors[lo : lo + ROWS, part] = best, far[np.arange(len(far)), best]
    return codes, errors


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch["numbers"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _add_up(books: np.ndarray):
    """Count and sum the parts that are nearest to each entry, over all vectors of a task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                numbers = _numbers(batch)
                codes, _ = nearest(numbers, books)
                for part, rows in enumerate(np.split(numbers, len(books), axis=1)):
                    count[part] += np.bincount(codes[:, part], minlength=books.shape[1])
                    np.add.at(total[part], codes[:, part], rows)
        part, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return scan


def _encode(books: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest(_numbers(batch), books)
                yield pa.record_batch([batch["kept"], pa.array(list(codes), pa.list_(pa.int64())), pa.array(errors.sum(axis=1))], ["kept", "codes", "error"])

    return scan


def _learn(numbers: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Move every entry to the mean of the parts nearest to it, ``rounds`` times."""
    for _ in range(rounds):
        sums = numbers.select("numbers").mapInArrow(_add_up(books), "part long, entry long, n long, total array<long>")
        totals = F.array(*[F.sum(F.col("total")[k]) for k in range(books.shape[2])])
        books = books.copy()
        for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), totals.alias("total")).collect():  # at most one row for each entry
            books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Codes ``id_col, *keep, codes, error`` of all vectors, and the codebooks.

    ``codes`` holds one entry number for each of the equal, consecutive ``parts`` of a vector,
    ``error`` the summed squared distances, in steps of ``1 / scale``.  The codebooks are an
    array of parts x entries x components, and begin with the vectors of the smallest ids.

    Vectors that are null or hold a null or non-finite component have no row; rows that repeat
    an id are coded each.  An empty table gives an empty result and codebooks without entries.
    Vectors of different or indivisible lengths, or with components whose scaled size is above
    2^26, are an error.
    """
    vector = F.col(vector_col)
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = F.struct(F.col(id_col), *keep)
    rows = staged(vectors.where(usable).select(F.col(id_col).alias("id"), kept.alias("kept"), numbers.alias("numbers")), "numbers")
    shortest, longest, largest = rows.agg(F.min(F.size("numbers")), F.max(F.size("numbers")), F.max(F.array_max(F.transform("numbers", F.abs)))).first()
    if not longest:
        coded = rows.select("kept.*", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return coded, np.zeros((parts, 0, 0), np.int64)
    if shortest != longest or longest % parts or largest > LARGEST:
        raise ValueError(f"vectors must have one length that {parts} divides and components up to {LARGEST // scale}")
    first = [r.numbers for r in rows.orderBy("id", "numbers").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = _learn(rows, books, rounds)
    kept_type = rows.schema["kept"].dataType.simpleString()
    coded = rows.select("kept", "numbers").mapInArrow(_encode(books), f"kept {kept_type}, codes array<long>, error long")
    return coded.select("kept.*", "codes", "error"), books


def restored(codes: Column, books: np.ndarray, scale: int = 1024) -> Column:
    """The vector that ``codes`` stand for: the middle of the steps of their entries."""
    entries = F.lit(((books + 0.5) / scale).reshape(-1, books.shape[2]).tolist())
    return F.flatten(F.transform(codes, lambda code, part: F.get(entries, (part * books.shape[1] + code).cast("int"))))
