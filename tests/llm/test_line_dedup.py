import random
import re
from collections import Counter, defaultdict

from terrastat.llm.line_dedup import drop_recurring_lines


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int")
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_recurring_lines(docs, **options).collect()}


def test_templates_with_numbers_and_words(spark):
    notice = "Dear customer your parcel {} has left {} by ground mail"
    own = ["an old lamp lights the narrow street at night", "we sailed past seven islands before the storm came", "bread rises slowly in a cold kitchen every winter", "my uncle repairs clocks in a shop by the harbour"]
    rows = [(i, notice.format(f"A{i}7", city) + "\n" + own[i]) for i, city in enumerate(["Rome", "Oslo", "Lima", "Bonn"])]
    found = cleaned(spark, rows)
    assert found[0] == (rows[0][1], 2, 0)  # the first document keeps the line
    assert {found[i] for i in (1, 2, 3)} == {(own[i], 2, 1) for i in (1, 2, 3)}


def test_long_passages_and_short_lines(spark):
    passage = " ".join(f"word{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(60))
    rows = [(i, f"Home\n{passage if i < 2 else 'nothing'}\n\nend {'abcdefghijkl'[i]}") for i in range(9)]
    found = cleaned(spark, rows)
    assert found[1] == ("Home\n\nend b", 4, 1)
    assert all(found[i][2] == 0 for i in range(9) if i != 1)


def test_notice_in_two_documents_with_another_name(spark):
    notice = "this page was written for the members of our club by {} and may be shared freely with friends"
    other = "this page was closed"
    rows = [(1, notice.format("anna") + "\n" + other), (2, notice.format("boris") + "\n" + other), (3, "nothing of that kind")]
    assert cleaned(spark, rows) == {1: (rows[0][1], 2, 0), 2: (other, 2, 1), 3: (rows[2][1], 1, 0)}


def plainly_cleaned(rows):
    """The same rules, line by line in plain Python."""
    lines = []
    for d, text in rows:
        for place, line in enumerate(text.split("\n")):
            tokens = tuple("<*>" if re.search("[0-9]", t) else t for t in line.strip().split(" "))
            if tokens != ("",):
                lines.append((d, place, tokens))
    leaves = defaultdict(Counter)
    for tokens in {tokens for _, _, tokens in lines}:
        leaves[len(tokens), tokens[:4]].update(enumerate(tokens))

    def template(tokens):
        seen, needed = leaves[len(tokens), tokens[:4]], -(-len(tokens) * 7 // 10)
        fixed = sorted(enumerate(tokens), key=lambda t: (-seen[t], t[0]))[:needed]
        return (len(tokens), frozenset(fixed)) if len(tokens) >= 8 and seen[fixed[-1]] > 1 else tokens

    holders = defaultdict(set)
    for d, _, tokens in lines:
        holders[template(tokens)].add(d)
    dropped = {(d, place) for d, place, tokens in lines if len(holders[template(tokens)]) >= (2 if len(tokens) >= 8 else 10) and d != min(holders[template(tokens)])}
    return {d: "\n".join(line for place, line in enumerate(text.split("\n")) if (d, place) not in dropped) for d, text in rows}


def test_equals_a_plain_version(spark):
    rng = random.Random(4)
    heads = ["we thank you for", "all rights are reserved", "posted on the board"]
    words = ["sun", "moon", "tide", "wind", "v7", "2024"]
    rows = []
    for d in range(120):
        lines = [" ".join([rng.choice(heads), *rng.choices(words, [9, 3, 1, 1, 1, 1], k=rng.randint(1, 7))]) for _ in range(rng.randint(0, 4))]
        rows.append((d, "\n".join(lines + rng.choices(["", "Home", f"own {'abcdefghij'[d % 10] * (d // 10 + 1)}"], k=2))))
    found = {d: text for d, (text, _, _) in cleaned(spark, rows).items()}
    assert found == plainly_cleaned(rows)
    assert sum(found[d] != text for d, text in rows) > 20


def test_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.n_dropped) for r in drop_recurring_lines(odd_docs).collect()}
    assert rows == {(1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), (9, 1), (10, 0), (None, 0)}
    assert drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert drop_recurring_lines(no_docs).count() == 0
