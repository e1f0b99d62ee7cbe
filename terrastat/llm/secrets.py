"""Find credentials in text: fixed patterns, and strings that look random.

Three patterns find assignments of secrets, cloud access keys and long hexadecimal strings.
Beyond them, every long string of token characters is scanned with a sliding window; the
Shannon entropy of the window, updated from the counts as one character enters and one
leaves, is compared with the limit for the string's character class.  Strings on the allow
list are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# kind, pattern, group that is measured, its least length, and signs of which a text with a
# match has one; in the order in which spans that start together are listed
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6, ":="),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, "A"),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24, "0123456789abcdef"),
)
KINDS = [*(kind for kind, *_ in PATTERNS), "entropy"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character class of a whole candidate and the bits per character from which it is random.
# Of random strings of 16, 36 and 62 different characters, 99 in 100 reach it in one window.
# Plain numbers and plain words have no class: card numbers and long words are no secrets.
CLASSES = (
    (re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+\Z"), 2.9),
    (re.compile(r"(?=.*[0-9])(?=.*[A-F])[0-9A-F]+\Z"), 2.9),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), 3.64),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])"), 3.4),
)
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\Z"),  # UUID
    re.compile(r".*(EXAMPLE|example|placeholder)"),  # shown in manuals
    re.compile(r"\d{4}-\d\d-\d\d[T_-]?[0-9-]*Z?\Z"),  # date and time
    # words and numbers, as in the path of a page
    re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+)(?:[+/_=-]+(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+))*[+/_=-]*\Z"),
)
# Words of names such as class paths, and the share of letters and digits in them from which
# a string is a name.  Of random keys of letters and digits, about one in 100 reaches it.
NAME_WORD = re.compile(r"[A-Z][a-z]{2,}|[a-z]{3,}")
NAME_SHARE = 0.75
_SHARE = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]

Span = tuple[str, int, int]


def random_stretch(candidate: str, limit: float) -> tuple[int, int] | None:
    """Start of the first and end of the last window with at least ``limit`` bits per character."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, -1, -1
    for i, letter in enumerate(candidate):
        n = counts.get(letter, 0)
        counts[letter] = n + 1
        total += _SHARE[n + 1] - _SHARE[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= limit:
                first, last = (i - WINDOW + 1 if first < 0 else first), i + 1
            gone = candidate[i - WINDOW + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += _SHARE[n - 1] - _SHARE[n]
    return None if first < 0 else (first, last)


def is_name(candidate: str) -> bool:
    """Whether a string in both cases is made of words, like ``parseHeader2FromStream``."""
    if candidate.islower() or candidate.isupper():
        return False
    return sum(map(len, NAME_WORD.findall(candidate))) >= NAME_SHARE * sum(map(str.isalnum, candidate))


def _outside(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of ``start:end`` that no span (ordered by start) covers."""
    for _, a, b in spans:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def secret_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all secrets in code points, by start and then kind."""
    found = [
        (kind, m.start(), m.end())
        for kind, pattern, group, least, signs in PATTERNS
        if any(sign in text for sign in signs)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    fixed = sorted(found, key=lambda s: s[1])
    for m in CANDIDATE.finditer(text):
        limit = next((bits for kind, bits in CLASSES if kind.match(m[0])), None)
        if limit is None or any(a.match(m[0]) for a in ALLOWED) or is_name(m[0]):
            continue
        for start, end in _outside(m.start(), m.end(), fixed):
            if stretch := random_stretch(text[start:end], limit):
                found.append(("entropy", start + stretch[0], start + stretch[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
def _spans(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, secrets``: for every row the array of its secrets (``kind, start, end``).

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; of a random-looking string, only
    the part outside the first three is listed.  Null and empty texts have an empty
    array.  Other columns are ignored.
    """
    return docs.select(F.col(id_col), _spans(F.col(text_col)).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
