import random
import re
from itertools import combinations

import pytest

from terrastat.llm import near_dedup
from terrastat.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Components by comparing every pair of documents."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    """Edited copies, among them a crowd that only its original holds together."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for edits, copies, size in ((2, 120, 130), (1, 5, 60), (3, 30, 300), (0, 4, 3)):
        original = [word() for _ in range(size)]
        rows.append(original)
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randint(0, edits + 1)):
                copy[rng.randrange(size)] = word()
            rows.append(copy)
    rows += [[word() for _ in range(80)] for _ in range(100)]
    rng.shuffle(rows)
    rows = [(i, " ".join(r).upper() if i % 5 == 0 else "\n".join(r)) for i, r in enumerate(rows)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)


@pytest.mark.parametrize("crowd", [near_dedup.CROWD, 100])
def test_many_tasks_keep_every_link(spark, monkeypatch, crowd):
    """Copies 0.86 similar to their original and 0.74 to most others, dealt over many tasks."""
    monkeypatch.setattr(near_dedup, "TASK_ROWS", 25)
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    rng = random.Random(6)
    original = [f"word{i}" for i in range(72)]
    rows = [(0, " ".join(original))]
    for i in range(1, 601):
        at = rng.randrange(4, 68)
        rows.append((i, " ".join([*original[:at], f"new{i}", *original[at + 1 :]])))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("limit", [near_dedup.CROWD, 100])
def test_documents_of_one_template(spark, monkeypatch, limit):
    """Records that all resemble each other; only edited copies of the same record are linked."""
    monkeypatch.setattr(near_dedup, "CROWD", limit)
    rng = random.Random(9)
    template = [f"field{i}" for i in range(120)]
    rows = []
    for record in range(200):
        own = list(template)
        for at in rng.sample(range(0, 120, 20), 3):
            own[at : at + 3] = [f"r{record}p{at}q{k}" for k in range(3)]
        for copy in range(4):
            words = list(own)
            for at in rng.sample(range(120), copy % 3):
                words[at] = f"edit{len(rows)}x{at}"
            rows.append((len(rows), " ".join(words)))
    rng.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)


def test_odd_rows(odd_docs):
    rows = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(odd_docs).collect()}
    assert rows == {
        (1, 10, 1, True), (2, 10, 1, False), (9, 10, 1, False), (3, 5, 3, True), (4, 0, 4, True), (5, 0, 5, True),
        (6, 0, 6, True), (7, 2, 7, True), (8, 1, 8, True), (10, 1, 10, True), (None, 1, None, True),
    }
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 10, 10, 3, 4, 5, 6, 7, 8, None]


def test_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == 0
