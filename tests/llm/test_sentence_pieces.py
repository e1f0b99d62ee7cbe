"""Tokens, places and texts equal those of the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from terrastat.llm import sentence_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SIGNS = "ab 'sT\t\n\r\x00\x85\xa0 éß漢字١½²ǅ😀́​▁.!<|>019eeth"
WORDS = ["the", " and", "  ", "ing", "123", "漢字", "▁", "ﬁne", "Ａ①", "\n", "x" * 30, " über", "é", "　", "ｶﾞ"]


def texts(seed):
    rng = random.Random(seed)
    random_signs = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    random_words = ["".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(1000)]
    return [*random_signs, *random_words, "", " ", "x" * 5000, "ab" * 3000 + "é" * 100, " " * 1000 + "a", "<s>a</s><unk><0x41>", None]


def message(number, value):
    """One field of a protocol-buffer message that holds bytes."""
    size, head = len(value), b""
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + head + bytes([size]) + value


@pytest.fixture(scope="module")
def mapped_file(tmp_path_factory):
    """The same vocabulary with a character map and with white space made single."""
    with open(FILE, "rb") as file:
        stored = list(sentence_pieces.fields(file.read()))
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(b"".join(message(n, rules if n == 3 else v) for n, v in stored if n <= 3))
    return str(path)


@pytest.mark.parametrize("mapped", [False, True])
def test_tokens_places_and_texts(mapped, mapped_file):
    path = mapped_file if mapped else FILE
    library, model, rows = SentencePieceProcessor(model_file=path), sentence_pieces.load_model(path), texts(mapped)
    tokens, bounds = model.encode(pa.array(rows))
    for text, ids, places, decoded in zip(rows, tokens.to_pylist(), bounds.to_pylist(), model.decode(tokens).to_pylist()):
        pieces = library.encode(text or "", return_type="proto").pieces
        assert ids == [p.id for p in pieces], text
        assert places == ([pieces[0].begin, *(p.end for p in pieces)] if pieces else []), text
        assert decoded == library.decode(ids), text


def test_decoding_any_tokens():
    library, model, rng = SentencePieceProcessor(model_file=FILE), sentence_pieces.load_model(FILE), random.Random(8)
    rows = [[rng.choice([0, 1, 2, 28705, 259, 261, rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 6))] for _ in range(2000)]
    assert model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [library.decode(r) for r in rows]
    assert model.decode(pa.array([None, [-1, 40_000], [0xE6 + 3]], pa.list_(pa.int32()))).to_pylist() == ["", "", "�"]


def test_forgetting_parts_changes_no_token(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KEPT_BYTES", 1000)
    library, model = SentencePieceProcessor(model_file=FILE), sentence_pieces.load_model.__wrapped__(FILE)
    for text in texts(3)[2000:2100]:
        assert model.encode(pa.array([text]))[0].to_pylist() == [library.encode(text)]
    assert model.held < 50_000


def test_odd_rows(odd_docs, no_docs):
    coded = sentence_pieces.encode_documents(odd_docs, FILE).join(odd_docs.select("doc_id", "text").distinct(), "doc_id")
    assert coded.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    assert coded.where("text is null or text = ''").agg(F.max(F.size("token_ids"))).first()[0] == 0
    assert coded.where("text <> '' and element_at(bounds, -1) <> octet_length(text)").count() == 0
    assert sentence_pieces.encode_documents(no_docs, FILE).count() == 0


def test_other_models_are_refused(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError):
        sentence_pieces.load_model(str(tmp_path / "empty.model"))
