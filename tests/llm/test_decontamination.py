import random
from collections import Counter

from terrastat.llm.decontamination import RADIUS, benchmark_matches, drop_contaminated, near_items


def prose(rng, n):
    return ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def test_planted_items(spark):
    rng = random.Random(8)
    items = [prose(rng, rng.randint(12, 60)) for _ in range(30)]
    docs, planted = [], {}
    for d in range(120):
        words = prose(rng, rng.randint(0, 400))
        if d % 3 == 0:
            item = d // 3 % 30
            copy = list(items[item])
            if d % 2 and len(copy) > 30:
                copy[0] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "!" for w in copy] if d % 4 == 0 else copy
            planted[d, item] = at
        elif d % 3 == 1:
            words += items[d % 30][: len(items[d % 30]) // 2]  # half an item is no leak
        docs.append((d, " ".join(words), "x"))
    table = spark.createDataFrame(docs, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in benchmark_matches(table, benchmark).collect()}
    assert found == planted
    by_fingerprint = {(r.doc_id, r.item_id) for r in benchmark_matches(table, benchmark, beyond_radius=False).collect()}
    assert by_fingerprint <= set(planted) and len(by_fingerprint) >= 0.9 * len(planted)
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d in range(120) if d % 3}


def test_items_that_just_reach_the_similarity(spark):
    """Of 46 shingles, 37 remain (0.804) when the last nine of 50 words differ, and 36 (0.783) with ten."""
    rng = random.Random(3)
    items = [prose(rng, 50) for _ in range(60)]
    docs = [(100 * cut + i, " ".join(prose(rng, 20) + item[:-cut] + prose(rng, 30))) for i, item in enumerate(items) for cut in (9, 10)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(900 + i, i, 20) for i in range(60)]


def test_near_fingerprints(spark):
    """Every item of equal length within the radius is found once, and no other."""
    rng = random.Random(5)
    items = [(k, 20 + k % 2, rng.getrandbits(64)) for k in range(60)]
    prints = set()
    for k, length, value in items:
        for changed in (0, 1, RADIUS - 1, RADIUS, RADIUS + 1):
            prints.add((length, value ^ sum(1 << bit for bit in rng.sample(range(64), changed))))
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    found = near_items(
        spark.createDataFrame([(n, signed(v)) for n, v in prints], "length int, print long"),
        spark.createDataFrame([(k, n, signed(v)) for k, n, v in items], "key long, length int, item_print long"),
    ).collect()
    expected = [(n, signed(v), k) for n, v in prints for k, length, value in items if n == length and (v ^ value).bit_count() <= RADIUS]
    assert Counter((r.length, r.print, r.key) for r in found) == Counter(expected)


def test_matches_equal_a_scan_of_all_windows(spark):
    """Few different words, so that items share shingles and texts repeat them by chance."""
    rng = random.Random(11)
    vocabulary = ["red", "old", "sea", "fog", "ant"]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 9, 14, 14)] + [["bee"], ["bee", "red"]]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 60))] for _ in range(25)]
    for t, item in zip(texts, items):
        texts.append(t[:9] + item + t[9:])

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shared = Counter(s for item in items for s in shingles(item))
    expected = {}
    for d, words in enumerate(texts):
        for k, item in enumerate(items):
            own = shingles(item)
            for start in range(len(words)):
                held = sum(1 / shared[s] for s in own & shingles(words[start : start + len(item)])) / sum(1 / shared[s] for s in own)
                if held >= 0.8 - 1e-9 and held > expected.get((d, k), (0, 0))[0] + 1e-9:
                    expected[d, k] = (held, start)
    found = benchmark_matches(
        spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == {pair: round(held, 6) for pair, (held, _) in expected.items()}


def test_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "brown fox jumps over the lazy dog"), (1, "brown fox jumps over the lazy dog"), (2, None), (3, ""), (None, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(odd_docs, benchmark).collect()) == [(1, 1), (2, 1), (9, 1)]
    assert benchmark_matches(no_docs, benchmark).count() == 0
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
