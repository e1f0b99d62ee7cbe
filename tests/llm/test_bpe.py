"""Tokens equal those of the tokenizers library, and decoding gives the text back."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrastat.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = "ab 'sT\t\n\r\x0b\x1c\x85\xa0 éß漢字١½²ǅ😀́​.!<|>0"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_tokens_of_random_texts(library):
    rng = random.Random(3)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["x" * 5000, "ab" * 3000 + "é" * 100, " " * 1000 + "a", "a<|endoftext|>b <|endoftext|>", "they're " * 400]
    tokenizer = bpe.load_tokenizer(FILE)
    tokens = tokenizer.encode(pa.array(texts))
    for text, ids, decoded in zip(texts, tokens.to_pylist(), tokenizer.decode(tokens).to_pylist()):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_decoding_cut_characters(library):
    tokenizer = bpe.load_tokenizer(FILE)
    ids = library.encode("漢字😀", add_special_tokens=False).ids
    cuts = [ids[cut:] for cut in range(len(ids))]
    decoded = tokenizer.decode(pa.array([*cuts, None, [-1, 60_000]], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(cut, skip_special_tokens=False) for cut in cuts] + ["", ""]


def test_round_trip_of_odd_rows(odd_docs):
    coded = bpe.encode_documents(odd_docs, FILE).join(odd_docs.select("doc_id", "text").distinct(), "doc_id")
    assert coded.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    assert coded.where("not restored").count() == 0
    assert coded.where("text is null or text = ''").agg(F.max(F.size("token_ids"))).first()[0] == 0


def test_no_rows(no_docs):
    assert bpe.encode_documents(no_docs, FILE).columns == ["doc_id", "token_ids", "decoded", "restored"]
    assert bpe.encode_documents(no_docs, FILE).count() == 0


def test_each_text_is_encoded_once(odd_docs):
    """One Python step makes both the tokens and the decoded text."""
    plan = bpe.encode_documents(odd_docs, FILE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_forgetting_pieces_changes_no_token(library, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 1000)
    tokenizer = bpe.load_tokenizer.__wrapped__(FILE)
    texts = [f"some words {i} and 漢字漢字漢字漢字漢字漢字漢字漢字{i}" for i in range(50)]
    for text in texts:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert tokenizer.held < 5000
