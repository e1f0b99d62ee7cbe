"""Digest columns of the queries over stored tables, against the public libraries."""

import hashlib
import os
import re
import zlib

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from terrastat.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_and_piece_digests(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = Tokenizer.from_file(queries.tokenizer_file())
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for query, encode, decode in (
        (queries.token_digests, lambda t: tokens.encode(t, add_special_tokens=False).ids, lambda i: tokens.decode(i, skip_special_tokens=False)),
        (queries.piece_digests, pieces.encode, pieces.decode),
    ):
        found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in query(spark, folder).collect()}
        ids = {d: encode(t) for d, t in texts.items()}
        assert found == {d: (len(i), sha(",".join(map(str, i))), sha(decode(i))) for d, i in ids.items()}


def base_spans(text):
    """Credentials of the three fixed kinds by a plain scan, as ``kind:start:end``."""
    kinds = [
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
        ("access", r"(AKIA[A-Z0-9]+)", 0, 20),
        ("hex", r"([0-9a-f]+)", 0, 24),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, flags, least) in enumerate(kinds) for m in re.finditer(pattern, text, flags) if len(m[1]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_columns_of_shards_secrets_and_models(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    raw = {d: (t or "").encode() for d, t in texts.items()}

    placed = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in raw.items()}
    assert len(placed) == len(texts)

    spans = {d: base_spans(t or "") for d, t in texts.items()}
    assert sum(map(len, spans.values())) > 10
    secrets = queries.document_secrets(spark, folder).collect()
    assert {r.doc_id: (r.n_assign + r.n_access + r.n_hex, r.base_sha256) for r in secrets} == {d: (len(s), sha(",".join(s))) for d, s in spans.items()}

    for query, parts, part in ((queries.document_languages, 4, 2), (queries.document_toxicity, 3, 1)):
        rows = query(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {d: zlib.crc32(str(d).encode()) % parts == part for d in texts}
        assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
