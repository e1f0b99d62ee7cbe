import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrastat.llm.language_id import UnigramModels, identify, letter_words, train, train_on_sample

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_word_likelihood_sums_all_segmentations():
    models = train(pa.array(["the theme then", "der die das"]), ["en", "de"], VOCABULARY)
    word = "thedas"
    chance = {int(k).to_bytes(8, "big").lstrip(b"\0"): p for k, p in zip(models.keys, models.chance)}
    total = np.zeros(2)
    for cuts in product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        pieces = [word[a:b].encode() for a, b in zip([0, *ends], ends)]
        if all(p in chance for p in pieces):
            total += np.prod([chance[p] for p in pieces], axis=0)
    words = letter_words(pa.array([word]))
    assert np.allclose(models.word_scores(words, np.array([0])), np.log(total))


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    models = train_on_sample(docs.where("doc_id % 2 = 0"), VOCABULARY)
    held = identify(docs.where("doc_id % 2 = 1"), models).join(docs, "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99
    assert held.where("score < 0 or score > 1").count() == 0


def test_unknown_script_leaves_other_texts_alone(spark):
    """The Tibetan letters are no real word; every piece of them is as rare as after a large sample."""
    models = train(pa.array(["the fox and the dog " * 40_000, "der Hund und die Katze " * 40_000]), ["en", "de"], VOCABULARY)
    texts = [(1, "\u0f40\u0f41\u0f42\u0f44" * 12), (2, "the dog and the fox"), (3, "die Katze und der Hund")]
    found = {r.doc_id: r for r in identify(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), models).collect()}
    assert (found[2].lang_pred, found[3].lang_pred) == ("en", "de")
    assert all(0.5 <= r.score <= 1 for r in found.values())
    rare = UnigramModels(models.keys, ["de", "en"], np.full_like(models.chance, 1e-9))
    assert np.isfinite(rare.word_scores(letter_words(pa.array([texts[0][1]])), np.arange(3))).all()


def test_odd_rows(spark, odd_docs, no_docs):
    known = spark.createDataFrame([(1, "the fox and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "none", None), (4, None, "fr")], "doc_id long, text string, lang string")
    found = identify(odd_docs, train_on_sample(known, VOCABULARY)).collect()
    assert len(found) == odd_docs.count()
    assert {r.lang_pred for r in found if r.doc_id in (4, 5, 6)} == {"und"}
    assert {r.lang_pred for r in found if r.doc_id not in (4, 5, 6)} <= {"en", "de"}
    assert identify(no_docs, train_on_sample(known, VOCABULARY)).count() == 0
    assert {r.lang_pred for r in identify(odd_docs, train_on_sample(known.limit(0), VOCABULARY)).collect()} == {"und"}
