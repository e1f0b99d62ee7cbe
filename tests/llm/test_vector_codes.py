import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastat.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes int"


def brute_force(rows, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry, in plain Python."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(part, p):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        codes = [[near(v[p], p)[0] for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                if mine := [v[p] for v, c in zip(cut, codes) if c[p] == e]:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    last = [[near(v[p], p) for p in range(parts)] for v in cut]
    return {i: ([c for c, _ in near], sum(e for _, e in near)) for (i, _), near in zip(kept, last)}, books


@pytest.mark.parametrize("spread", [0.01, 1.0, 60_000.0])
def test_codes_equal_brute_force(spark, monkeypatch, spread):
    """Few steps make many equal distances; large components need 64 bits."""
    monkeypatch.setattr(vector_codes, "ROWS", 50)
    rng = random.Random(spread)
    rows = [(i, [float(np.float32(rng.uniform(-spread, spread))) for _ in range(8)]) for i in rng.sample(range(1000), 300)]
    rows += [(2000, None), (2001, [math.nan] * 8), (-1, [math.inf] + [0.0] * 7), (-2, [None] + [0.0] * 7), (3000, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1, "a", 2) for i, v in rows], SCHEMA).repartition(3)
    coded, books = vector_codes.compress_vectors(table, entries=20, keep=["label"])
    codes, expected = brute_force(rows, 4, 20, 4)
    assert books.tolist() == expected
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == codes
    assert coded.columns == ["vec_id", "label", "codes", "error"]


def test_restored_vectors(spark):
    """With as many entries as vectors, only the rounding to steps is lost."""
    table = spark.createDataFrame([(i, [i / 7, -i / 9, 0.3, i * 1.0], 0, "", 0) for i in range(10)], SCHEMA)
    coded, books = vector_codes.compress_vectors(table, parts=2)
    both = coded.join(table.select("vec_id", "embedding"), "vec_id").select("embedding", vector_codes.restored(F.col("codes"), books).alias("back"))
    assert all(abs(a - b) <= 0.51 / 1024 for r in both.collect() for a, b in zip(r.embedding, r.back))


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0] * 4, None, "", 0), (1, [1.0] * 4, None, "", 0), (2, [1.0] * 6, None, "", 0), (3, None, 1, "", 0)], SCHEMA)
    coded, books = vector_codes.compress_vectors(table.where("vec_id = 1"), keep=["label"])
    assert [tuple(r) for r in coded.collect()] == [(1, None, [0] * 4, 0)] * 2
    assert books.shape == (4, 2, 1)
    for none in (table.limit(0), table.where("vec_id = 3")):
        coded, books = vector_codes.compress_vectors(none)
        assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table)
