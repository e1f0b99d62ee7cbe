"""The insults in these made-up texts stand for a lexicon that the model must find itself."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from terrastat.llm.toxicity import STEM_BYTES, drop_toxic, posterior_labels, stem_hashes, toxicity, train, train_on_sample

INSULTS = ["gnarfling", "plorkish", "zubbering", "kwetch"]


def invented(n, seed):
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        toxic = rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "er"]))
        texts.append((i + seed * 10_000, " ".join(words)))
        labels.append((i + seed * 10_000, int(toxic)))
    return texts, labels


def test_held_out_texts(spark, odd_docs, no_docs):
    (texts, labels), (new, truth) = invented(600, 1), invented(300, 2)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train_on_sample(docs, table)
    fresh = spark.createDataFrame(new, "doc_id long, text string")
    scores = {r.doc_id: r.s for r in fresh.select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, t in truth]) > 0.97
    assert {r.doc_id for r in drop_toxic(fresh, model).collect()} == {i for i, s in scores.items() if s < 0.7}

    odd = odd_docs.select(toxicity(F.col("text"), model).alias("s")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.s < 0.7 for r in odd)
    assert drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert drop_toxic(no_docs, model).count() == 0
    untaught = train_on_sample(docs, table.limit(0))
    assert drop_toxic(odd_docs, untaught).count() == odd_docs.count()


def test_label_model_corrects_wrong_labels_and_sees_copied_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.4
    given = truth ^ (rng.random(4000) < 0.15)
    voters = np.stack([np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.1) for _ in range(6)], axis=1)
    noise = rng.random(4000) < 0.5
    copies = np.stack([noise] * 8, axis=1)  # one random opinion, repeated
    label = posterior_labels(np.hstack([voters, copies]), given) > 0.5
    assert (label == truth).mean() > 0.95 > (given == truth).mean()


def test_texts_with_a_single_insult():
    """Most made-up insults are rare, and one is enough: the other voters' silence is no acquittal."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    insults = ["".join(rng.choice("bcdfghjkpqvwxz") for _ in range(7)) for _ in range(60)]

    def sample(n):
        toxic = np.array([rng.random() < 0.3 for _ in range(n)])
        return pa.array([" ".join([word() for _ in range(30)] + rng.sample(insults, rng.choice([1, 1, 6])) * int(t)) for t in toxic]), toxic

    texts, toxic = sample(3000)
    model = train(texts, toxic, np.where(toxic, 1.0, 4.0))
    fresh, truth = sample(1000)
    found = model.score(fresh) >= 0.7
    assert found[truth].mean() > 0.95 and found[~truth].mean() < 0.01


def test_words_inside_unspaced_clauses_and_compounds(spark):
    """The made-up insults stand anywhere in clauses without spaces, and inside long compounds."""
    rng = random.Random(7)
    sign = lambda: chr(rng.randrange(0x4E00, 0x5600))
    clause = lambda: [sign() for _ in range(30)]

    def text(toxic):
        clauses = [clause() for _ in range(5)]
        for c in clauses if toxic else ():
            c[15:15] = "齰齱"
        return "，".join("".join(c) for c in clauses)

    rows = [(i, text(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_on_sample(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    fresh = [(i, text(i % 2 == 0)) for i in range(100)]
    scores = {r.doc_id: r.s for r in spark.createDataFrame(fresh, "doc_id long, text string").select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 2 == 0) for i, _ in fresh]) > 0.97


def test_all_stems_by_brute_force():
    """Stems of short words, and of any place in a long run, are the only ones."""
    texts = ["ab abcd, Überlangeswortgefüge", "", "漢字漢字漢字漢"]
    found = {}
    for length, (text, stem) in zip(STEM_BYTES, stem_hashes(pa.array(texts))):
        for t, h in zip(text.tolist(), stem.tolist()):
            found.setdefault((t, length), set()).add(h)
    for t, whole in enumerate(texts):
        for length in STEM_BYTES:
            expected = set()
            for word in re.findall(r"\w+", whole.lower()):
                raw = word.encode()
                starts = [len(word[:k].encode()) for k in range(len(word))] if len(raw) > max(STEM_BYTES) else [0]
                expected |= {raw[a : a + length] for a in starts if a + length <= len(raw)}
            assert len(found.get((t, length), ())) == len(expected)
