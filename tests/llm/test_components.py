import random

from terrastat.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 260)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    group = {}
    for a, b in links:
        if a is not None and a != b:
            group.setdefault(a, a), group.setdefault(b, b)
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == group
    assert found.count() == len(group)
