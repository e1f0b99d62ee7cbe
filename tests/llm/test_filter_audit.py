import random
import re
from itertools import permutations

import pytest

from terrastat.llm import filter_audit

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def brute_force(docs, labels):
    """Apply the filters one after the other, in each order."""
    failed = {}
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j < i for j, t, _ in docs),
        }
        failed[i] = ("".join(f for f in fails if fails[f]), part or "")
    out, shapley = {}, {}
    for part in {p for _, p in failed.values()}:
        for order in permutations("ABCDE"):
            left, gone = [i for i in failed if failed[i][1] == part], []
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in failed[i][0]]
                left = [i for i in left if f not in failed[i][0]]
                out[part, "".join(order), step] = (
                    len(left), len(removed), sum(f in failed[i][0] for i in gone), sum(failed[i] == (f, part) for i in failed),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                )
                gone += removed
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("group", [filter_audit.GROUP, 3])
def test_counts_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(filter_audit, "GROUP", group)
    rng = random.Random(5)
    texts = [None, "", " ", "short", "a b\tc\x0bd e"]
    for _ in range(40):
        words = [rng.choice(["Word", "wörd", "W", "漢字", *(f"w{k}" for k in range(rng.choice([3, 90, 400])))]) for _ in range(rng.choice([150, 199, 200, 300]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", "", " $", "|"]))
    docs = [(i, rng.choice(texts), rng.choice(["de", "en", None])) for i in rng.sample(range(1000), 160)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if rng.random() < 0.6}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, failed int")
    found = filter_audit.audit_filters(table, spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in found.collect()} == brute_force(docs, labels)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(odd_docs, labels, part_col="key").where("filter_order = 'EABCD' and step = 1").collect()
    # Of the equal texts 1 and 9 the latter goes, and of null and empty texts the second.
    assert [(r.part, r.removed, r.kept, r.good_lost) for r in rows] == [("a", 2, 10, 0)]
    assert filter_audit.audit_filters(no_docs, labels, part_col="key").count() == 0
