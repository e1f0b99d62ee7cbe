"""Near duplicates of whole documents with MinHash and an LSH forest.

A document's set holds its distinct five-word shingles.  Its signature has one byte for each
of 128 random orders of all shingles.  Each tree of the forest reads the signature from
another place on, and documents that share a prefix there form a region:

* in a crowded region, all documents meet its pivots, the documents closest to the commonest
  signatures.  A pivot links a large group of edited copies through their original, so the
  number of candidates grows with the size of the group, not with its square;
* documents that meet the same pivots, directly or through others, are a family.  Inside a
  family each document is reduced to its difference from one pivot, and an exact join on the
  rarest parts of these differences finds every link that is left;
* in the other regions, which are small, documents are sorted by their signature from the
  tree's place on.  Each meets the neighbours with the longest common prefix first and then
  the others, except those of its own family.

Regions and families are gathered by key, so the result does not depend on the number of
tasks.  Candidates are confirmed on the full shingle sets.  Documents with equal sets are
handled as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from terrastat.llm.components import connected_components
from terrastat.llm.staging import small_side
from terrastat.llm.words import find_words, mix, slices
from terrastat.session import staged

SHINGLE_WORDS = 5
HASHES = 128  # bytes of a signature
TREES = 16
MISSED = 3e-4  # chance that a pair just similar enough shares the least prefix in no tree
CROWDED = 32  # documents of a region from which on all meet its pivots first
CROWD = 1000  # documents of a region from which on all belong to one family
SAMPLE = 1000  # documents that show the commonest signatures of a region or shingles of a family
LEAST_GROUP = 8  # documents of the sample that make a signature or a shingle common
SLACK = 4.5  # standard deviations by which an estimate may fall short of the similarity
BATCH_ROWS = 50_000  # shingles that leave a task at a time
TASK_ROWS = 300_000  # rows of the forest that one task holds

_random = np.random.default_rng(5)
_PLACE = _random.integers(0, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_FACTOR = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
_TERM = _random.integers(0, 2**32, HASHES, np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as lower case and words are separated by ASCII white space.  A text of fewer
    than five words has its whole sequence as one shingle; one without words has none.
    """
    words = find_words(texts)
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    shingles = sum((padded[k : k + len(hashes)] * _PLACE[k] for k in range(SHINGLE_WORDS)), np.zeros(len(hashes), np.uint64))
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        count = hi - lo
        if 0 < count < SHINGLE_WORDS:
            whole = (hashes[lo:hi] * _PLACE[:count]).sum(dtype=np.uint64) + np.uint64(count)
            sets.append(mix(np.array([whole])))
            continue
        found = np.sort(mix(shingles[lo : max(lo, hi - SHINGLE_WORDS + 1)]))
        sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` bytes for each non-empty set."""
    start = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint8)
    for k in range(HASHES):
        least = np.minimum.reduceat(values * _FACTOR[k] + _TERM[k], start)
        least = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        out[:, k] = (least ^ (least >> np.uint32(12))) * np.uint32(0x297A2D39) >> np.uint32(24)
    return out


@F.arrow_udf(StructType().add("shingles", "long").add("set_hash", "binary").add("signature", "binary"))
def _sketch(texts: pa.Array) -> pa.Array:
    count, digest, signature = [], [], []
    for part in slices(texts):
        sets = shingle_sets(part)
        count += map(len, sets)
        full = [s for s in sets if len(s)]
        rows = iter(signatures(full) if full else ())
        for s in sets:
            digest.append(np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(99)).sum(dtype=np.uint64)]).tobytes() if len(s) else None)
            signature.append(next(rows).tobytes() if len(s) else None)
    return pa.StructArray.from_arrays([pa.array(count, pa.int64()), pa.array(digest, pa.binary()), pa.array(signature, pa.binary())], ["shingles", "set_hash", "signature"])


@F.arrow_udf(BinaryType())
def _full_set(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for part in slices(texts) for s in shingle_sets(part)], pa.binary())


@F.arrow_udf(LongType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    def common(a: bytes, b: bytes) -> int:
        both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
        return int((both[1:] == both[:-1]).sum())

    return pa.array([common(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.int64())


def _bytes(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, HASHES)


@F.arrow_udf(LongType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((_bytes(left) == _bytes(right)).sum(axis=1), pa.int64())


def common_signatures(rows: np.ndarray, agree: int) -> list[np.ndarray]:
    """The commonest byte at each place, for one group of similar signatures after the other."""
    found = []
    while len(rows) >= LEAST_GROUP:
        common = np.bincount((rows + 256 * np.arange(HASHES)).ravel(), minlength=256 * HASHES).reshape(HASHES, 256).argmax(axis=1).astype(np.uint8)
        closest = rows[(rows == common).sum(axis=1).argmax()]
        near = (rows == closest).sum(axis=1) >= agree
        if near.sum() < LEAST_GROUP:
            break
        found.append(common)
        rows = rows[~near]
    return found


def region_pairs(signatures: np.ndarray, region: np.ndarray, component: np.ndarray, family: np.ndarray, agree: int) -> np.ndarray:
    """All pairs of rows of one region, but of different components and families, with
    ``agree`` equal bytes.

    The rows of a region stand together, so the nearest neighbours are compared first.
    """
    found, step = [np.zeros((0, 2), np.int64)], 1
    later = np.arange(1, len(region))
    while len(later := later[later >= step]) and len(later := later[region[later] == region[later - step]]):
        apart = later[(component[later] != component[later - step]) & (family[later] != family[later - step])]
        for k in range(0, len(apart), 20_000):
            some = apart[k : k + 20_000]
            near = some[(signatures[some] == signatures[some - step]).sum(axis=1) >= agree]
            found.append(np.stack([near, near - step], axis=1))
        step += 1
    return np.concatenate(found)


def _compare(agree: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        part = pa.Table.from_batches(held).combine_chunks()
        pairs = region_pairs(_bytes(part["signature"]), part["region"].to_numpy(), part["component"].to_numpy(), part["family"].to_numpy(), agree)
        pairs = np.unique(np.sort(part["id"].to_numpy()[pairs], axis=1), axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return scan


def _order(tree: Column) -> Column:
    """The signature from the place on at which a tree begins."""
    return F.substring(F.concat("signature", "signature"), tree * (HASHES // TREES) + 1, F.lit(HASHES))


def _regions(forest: DataFrame, depth: int) -> DataFrame:
    """``forest`` with the region of each row: its tree and the first ``depth`` bytes there."""
    return forest.withColumn("region", F.xxhash64("tree", F.substring(_order(F.col("tree")), F.lit(1), F.lit(depth))))


def _pivot_pairs(forest: DataFrame, depth: int, agree: int) -> DataFrame | None:
    """Pairs ``id, pivot`` of the documents of crowded regions with the pivots there, if any.

    Every document of a region of more than ``CROWD`` meets one pivot at least, so that all of
    them are in one family."""
    placed = _regions(forest, depth)
    crowded = staged(placed.groupBy("region").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") > CROWDED), "crowded")
    if crowded.isEmpty():
        return None
    members = staged(placed.join(small_side(crowded), "region").select("id", "signature", "region", "n", "first"), "members")

    def targets(sample: pa.Table) -> pa.Table:
        found = [c.tobytes() for c in common_signatures(_bytes(sample["signature"]), agree)]
        return pa.table({"region": pa.array([sample["region"][0].as_py()] * len(found), pa.int64()), "target": pa.array(found, pa.binary())})

    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = members.where(share < SAMPLE / F.col("n")).select("region", "signature")
    common = staged(sample.groupBy("region").applyInArrow(targets, "region long, target binary"), "common")
    # Of equally close documents, each region takes another one.
    closeness = F.struct(_agreement("signature", "target").alias("agreement"), F.xxhash64("id", "region").alias("draw"), "id", "signature")
    scored = members.join(small_side(common), "region").select("region", "target", closeness.alias("c"))
    pivots = scored.groupBy("region", "target").agg(F.max("c").alias("c")).select("region", F.col("c.id").alias("pivot"), F.col("c.signature").alias("target"))
    met = members.join(small_side(staged(pivots, "pivots")), "region").where("id <> pivot").where(_agreement("signature", "target") >= agree)
    gathered = members.where((F.col("n") > CROWD) & (F.col("id") != F.col("first")))
    return staged(met.select("id", "pivot").union(gathered.select("id", "first")).distinct(), "met")


def _region_pairs(forest: DataFrame, depth: int, agree: int) -> DataFrame:
    """Pairs ``a, b`` of similar signatures in a region that are in different components and
    families."""
    placed = _regions(forest, depth)
    spans = [side(c).alias(f"{name}_{c}") for c in ("component", "family") for name, side in (("low", F.min), ("high", F.max))]
    mixed = placed.groupBy("region").agg(*spans).where("low_component <> high_component and low_family <> high_family").select("region")
    members = placed.join(small_side(staged(mixed, "regions")), "region")
    members = staged(members.select("region", "id", "component", "family", "signature", "tree"), "members")
    tasks = max(forest.sparkSession.sparkContext.defaultParallelism, -(-members.count() // TASK_ROWS))
    ordered = members.repartition(tasks, "region").sortWithinPartitions("region", _order(F.col("tree")))
    return ordered.mapInArrow(_compare(agree), "a long, b long")


def rare_differences(own: np.ndarray, pivot: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> tuple[bool, float, np.ndarray, np.ndarray]:
    """How a set differs from its pivot, as far as links to other sets can depend on it.

    Returns whether the set is linked to the pivot, its ``reach``, and shingles that only one
    of the two sets has, each with a ``bound``.  Two sets of which at most one is linked to the
    pivot can only be linked themselves if they share one of these shingles and the reach of
    each is at most the bound that the other has there.

    With ``c = (1 - s) / (1 + s)``, sets x and y have at least the similarity s when they
    differ in at most ``c * (|x| + |y|)`` shingles.  Their differences D from the pivot then
    share at least ``(|D(x)| + |D(y)| - c * (|x| + |y|)) / 2``, so that the first shared one, in
    an order that is the same for all sets, has at least so many behind it.  Rare ones come
    first: ``common`` (sorted) and ``counts`` tell how often a sample of documents has them.
    """
    differing = np.setxor1d(own, pivot, assume_unique=True)
    slack = (100 - percent) / (100 + percent)
    linked = len(differing) <= slack * (len(own) + len(pivot)) + 1e-6
    at = np.minimum(np.searchsorted(common, differing), max(len(common) - 1, 0))
    frequency = np.where(common[at] == differing, counts[at], 0) if len(common) else np.zeros(len(differing), np.int64)
    missing = np.isin(differing, pivot, assume_unique=True)
    frequency = np.where(missing, SAMPLE - frequency, frequency)
    differing = differing[np.lexsort((differing, frequency))]
    bound = len(differing) + slack * len(own) - 2.0 * np.arange(len(differing)) + 1e-6
    # The reach of a set is at least -slack * |pivot|, and above slack * |pivot| without a link.
    useful = bound >= slack * len(pivot) * (1 if linked else -1)
    return linked, len(differing) - slack * len(own), differing[useful], bound[useful]


def _differences(percent: int):
    names = ["family", "id", "component", "linked", "reach", "shingle", "bound"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                family, node, component, *sets = (column[row].as_py() for column in batch.columns)
                own, pivot, common, counts = (np.frombuffer(x, np.uint64) for x in sets)
                linked, reach, shingles, bounds = rare_differences(own, pivot, common, counts.astype(np.int64), percent)
                same = [np.full(len(shingles), value) for value in (family, node, component, linked, reach)]
                held.append([*same, shingles.view(np.int64), bounds])
                rows += len(shingles)
                if rows >= BATCH_ROWS:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*held)], names)
                    held, rows = [], 0
        if held:
            yield pa.record_batch([np.concatenate(c) for c in zip(*held)], names)

    return scan


def _family_pairs(members: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one family and different components that may be linked, among them
    every document with the pivot.

    ``members`` has ``id, family, component``, ``pivots`` one ``family, pivot`` each, and
    ``sets`` the shingles of all of them."""

    def frequencies(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(np.concatenate([np.frombuffer(s.as_py(), np.uint64) for s in sample["full"]]), return_counts=True)
        common = counts >= LEAST_GROUP
        found = [sample["family"][0].as_py(), shingles[common].tobytes(), counts[common].astype(np.uint64).tobytes()]
        return pa.table({name: [value] for name, value in zip(("family", "common", "counts"), found)})

    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    sizes = staged(sizes.select("family", "n"), "sizes")
    members = staged(members.join(small_side(sizes), "family"), "members")
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = members.where(share < SAMPLE / F.col("n")).join(sets, "id").select("family", "full")
    common = sample.groupBy("family").applyInArrow(frequencies, "family long, common binary, counts binary")
    known = pivots.join(sets.toDF("pivot", "pivot_set"), "pivot").join(small_side(sizes), "family", "left_semi").join(common, "family", "left")
    empty = F.lit(b"")
    known = known.select("family", "pivot_set", F.coalesce("common", empty).alias("common"), F.coalesce("counts", empty).alias("counts"))
    paired = members.join(sets, "id").join(small_side(staged(known, "known"), wide=["pivot_set", "common", "counts"]), "family")
    paired = paired.select("family", "id", "component", "full", "pivot_set", "common", "counts")
    schema = "family long, id long, component long, linked boolean, reach double, shingle long, bound double"
    parts = staged(paired.mapInArrow(_differences(percent), schema), "differences")
    x, y = parts.where("not linked").alias("x"), parts.alias("y")
    meet = "x.family = y.family and x.shingle = y.shingle and x.component <> y.component and x.reach <= y.bound and y.reach <= x.bound"
    found = x.join(y, F.expr(meet)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    of_pivots = members.select(F.col("id").alias("pivot"), F.col("component").alias("pivot_component"))
    to_pivot = members.join(small_side(staged(pivots.join(of_pivots, "pivot"), "pivots")), "family").where("component <> pivot_component")
    return found.union(to_pivot.select("id", "pivot")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sets(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, full``: the shingles of the documents in ``ids``, built again from their texts."""
    wanted = staged(ids.distinct(), "paired")
    return staged(texts.join(small_side(wanted), "id", "left_semi").select("id", _full_set("text").alias("full")), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough by their full sets."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    shared = pairs.join(left, "a").join(right, "b").select("a", "b", _shared("left", "right").alias("shared"), ((F.octet_length("left") + F.octet_length("right")) / 8).cast("long").alias("total"))
    return staged(shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"), "confirmed")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Two documents are linked when their sets share at least ``percent`` hundredths of their
    union.  ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document that has it.  Null, empty and blank texts have no shingles and are linked with
    nothing.  Rows with a null id are linked with nothing either and stay.  Rows that repeat
    an id and its text share one verdict.  An empty table gives an empty result, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = staged(texts.select("id", _sketch("text").alias("s")).select("id", "s.*"), "signatures")
    usable = F.col("id").isNotNull() & F.col("set_hash").isNotNull()

    # Documents with equal sets are one node, named by the smallest id.
    nodes = sketched.where(usable).groupBy("set_hash").agg(F.min("id").alias("node"), F.min("shingles").alias("shingles"), F.min("signature").alias("signature"))
    nodes = staged(nodes, "nodes")
    similarity = percent / 100
    depth = max(1, int(math.log(1 - MISSED ** (1 / TREES)) / math.log(similarity))) if percent < 100 else HASHES
    agree = int(HASHES * similarity - SLACK * (HASHES * similarity * (1 - similarity)) ** 0.5)

    def forest(known: DataFrame) -> DataFrame:
        return known.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))

    known = nodes.select(F.col("node").alias("id"), "signature")
    links = None
    met = _pivot_pairs(forest(known), depth, agree)
    if met:
        pairs = met.toDF("a", "b")
        sets = _sets(_ends(pairs), texts)
        links = _confirmed(pairs, sets, percent)
        joined = staged(connected_components(links), "joined")
        families = staged(connected_components(pairs).withColumnRenamed("component", "family"), "families")
        members = staged(families.join(joined, "id", "left").select("id", "family", F.coalesce("component", "id").alias("component")), "members")
        # The pivot that most documents of a family have met stands for it.
        popular = met.groupBy("pivot").agg(F.count("*").alias("n")).join(families.withColumnRenamed("id", "pivot"), "pivot")
        pivots = popular.groupBy("family").agg(F.max(F.struct("n", "pivot")).alias("p")).select("family", "p.pivot")
        inside = staged(_family_pairs(members, pivots, sets, percent), "pairs")
        links = links.union(_confirmed(inside, sets, percent))
        known = staged(known.join(members, "id", "left").withColumns({c: F.coalesce(c, "id") for c in ("component", "family")}), "nodes")
    else:
        known = known.withColumns({"component": F.col("id"), "family": F.col("id")})
    others = staged(_region_pairs(forest(known), depth, agree).distinct(), "pairs")
    others = _confirmed(others, _sets(_ends(others), texts), percent)
    components = connected_components(links.union(others) if links else others)
    placed = (
        nodes.select("set_hash", F.col("node").alias("id")).join(components, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component_id"))
    )
    grouped = sketched.where(usable).join(placed, "set_hash").select("id", "shingles", "component_id")
    alone = sketched.where(~usable).select("id", "shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias(id_col), F.col("shingles").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with all columns, less the documents that are not ``kept``."""
    dropped = near_duplicate_groups(docs, id_col, text_col, percent).where("not kept").select(id_col).distinct()
    return docs.join(small_side(staged(dropped, "near-copies")), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
