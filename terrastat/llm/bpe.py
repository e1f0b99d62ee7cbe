"""Byte-level BPE encoding and decoding with a public tokenizer file.

A text is split into pieces (words with their leading space, runs of digits, of other signs
and of white space), and each different piece of a batch is encoded once.  Pieces are merged
side by side: each short piece is a row of an array that holds the ranks of its adjacent
parts.  Every round finds each row's lowest rank, deletes the boundary it stands for, and
looks up the two ranks beside it, until no adjacent parts can be merged.  Long pieces have
their ranks in a heap, which keeps the work nearly in proportion to their length.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terrastat.llm.words import slices

# How byte-level BPE files of this kind split a text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of Latin letters, in the faster standard library, and the signs of all
# other texts, for which its classes of letters, digits and spaces differ.
LATIN_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_LATIN = re.compile("[^\\x00-\\u024f]|[\\x1c-\\x1f\\xb2\\xb3\\xb9\\xbc-\\xbe]")
SHORT = 32  # bytes of the longest piece that is merged in an array row
KEPT_BYTES = 32 << 20  # about what a worker may hold for the pieces it remembers
PIECE_BYTES = 150  # what a remembered piece takes besides its own bytes
TOGETHER = 1 << 20  # bytes of text that are encoded at a time
DECODED_TOGETHER = 1000  # lists of tokens
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass
class Tokenizer:
    """Merge ranks and token bytes of one tokenizer file."""

    byte_ids: np.ndarray  # token of each single byte
    pair_keys: np.ndarray  # left id << 32 | right id, sorted
    pair_ranks: np.ndarray
    merged: np.ndarray  # token that each rank makes
    token_bytes: dict[int, bytes]
    special: dict[str, int]  # texts that are tokens by themselves

    def __post_init__(self) -> None:
        self.any_pieces, self.latin_pieces = regex.compile(PIECES), re.compile(LATIN_PIECES)
        longest = max(self.token_bytes) + 1
        self.text_bytes = np.frombuffer(b"".join(map(self.token_bytes.__getitem__, range(longest))), np.uint8)
        self.text_start = np.cumsum([0, *(len(self.token_bytes[i]) for i in range(longest))])
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pieces."""
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # the next number for a new piece
        self.held = 0  # bytes
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank of each pair key, for pieces that are merged one by one."""
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_RANK)

    def _merge_short(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Encode pieces of at most ``SHORT`` bytes, all in one array."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(size.max())
        inside = np.arange(width) < size[:, None]
        parts = np.full((len(pieces), width + 1), -1, np.int32)
        parts[:, :-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full((len(pieces), width + 1), NO_RANK, np.int32)
        both = inside[:, 1:]
        rank[:, : width - 1][both] = self.ranks(parts[:, : width - 1][both], parts[:, 1:width][both])
        done: list[np.ndarray | None] = [None] * len(pieces)
        row, column = np.arange(len(pieces)), np.arange(width)
        while len(row):
            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(row)), at]
            ended = lowest == NO_RANK
            if ended.any():
                for r, ids, n in zip(row[ended], parts[ended], size[ended]):
                    done[r] = ids[:n]
                live = ~ended
                row, parts, rank, size, at, lowest = row[live], parts[live], rank[live], size[live], at[live], lowest[live]
                if not len(row):
                    break
            # Delete the boundary after part ``at``: all later parts move up by one.
            later = column > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            rank[:, :-1] = np.where(later, rank[:, 1:], rank[:, :-1])
            size -= 1
            here = np.arange(len(row))
            parts[here, at] = self.merged[lowest]
            after = at + 1 < size
            rank[here, at] = np.where(after, self.ranks(parts[here, at], parts[here, np.minimum(at + 1, width)]), NO_RANK)
            before = at > 0
            rank[here[before], at[before] - 1] = self.ranks(parts[here[before], at[before] - 1], parts[here[before], at[before]])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Encode one long piece with a heap of ranks."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        rank = self.rank_of
        following, previous = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(r, i) for i in range(len(ids) - 1) if (r := rank.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = following[i]
            if ids[i] < 0 or j < 0 or rank.get(ids[i] << 32 | ids[j]) != r:
                continue  # one of the two parts has changed since
            ids[i], ids[j] = int(self.merged[r]), -1
            following[i] = following[j]
            if following[j] >= 0:
                previous[following[j]] = i
            for left, right in ((previous[i], i), (i, following[i])):
                if left >= 0 and right >= 0 and (r := rank.get(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, (r, left))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember them after the known ones."""
        raw = [p.encode() for p in pieces]
        found: list[np.ndarray | None] = [None] * len(raw)
        by_size = sorted((i for i, b in enumerate(raw) if len(b) <= SHORT), key=lambda i: len(raw[i]))
        for k in range(0, len(by_size), 4096):
            block = by_size[k : k + 4096]
            for i, ids in zip(block, self._merge_short([raw[i] for i in block])):
                found[i] = ids
        for i, b in enumerate(raw):
            if pieces[i] in self.special:
                found[i] = np.array([self.special[pieces[i]]], np.int32)
            elif found[i] is None:
                found[i] = self._merge_long(b)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(f) for f in found])])
        self.ids = np.concatenate([self.ids, *found])
        self.held += sum(PIECE_BYTES + 2 * len(b) for b in raw)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; special texts of the tokenizer file become their token."""
        if self.held > KEPT_BYTES:
            self.forget()
        counts, numbers, before = [], [], len(self.known)
        known = self.known
        for text in texts.to_pylist():
            n = 0
            split = (self.any_pieces if NOT_LATIN.search(text or "") else self.latin_pieces).findall
            for part in self.parts(text or ""):
                found = [part] if part in self.special else split(part)
                n += len(found)
                numbers.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
            counts.append(n)
        if len(known) > before:
            self._learn(list(known)[before:])
        piece = np.concatenate([*numbers, np.zeros(0, np.int64)])
        ids, size = gather(self.ids, self.start[piece], self.start[piece + 1])
        token_end = np.concatenate([[0], np.cumsum(size)])
        offsets = token_end[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def parts(self, text: str) -> list[str]:
        """``text`` cut before and after each special text."""
        if not any(s in text for s in self.special):
            return [text]
        return [p for p in regex.split("({})".format("|".join(map(regex.escape, self.special))), text) if p]

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The text of each list of tokens.

        Bytes that are no UTF-8 become U+FFFD; null lists and unknown tokens give no text.
        """
        tokens = pa.array(tokens.to_pylist(), tokens.type) if tokens.null_count else tokens
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        ids = np.where((ids < 0) | (ids >= len(self.text_start) - 1), len(self.text_start) - 1, ids)
        start = np.append(self.text_start, self.text_start[-1])
        data, size = gather(self.text_bytes, start[ids], start[ids + 1])
        lists = np.cumsum(np.concatenate([[0], np.nan_to_num(pc.list_value_length(tokens).to_numpy(zero_copy_only=False)).astype(np.int64)]))
        offsets = np.concatenate([[0], np.cumsum(size)])[lists]
        raw = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # some text ends or begins inside a character
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def gather(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start[i]:end[i]]`` for all i, one after another, and their lengths."""
    size = end - start
    shift = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]) if len(size) else start, size)
    return values[np.arange(len(shift)) + shift], size


class _TokenBytes(dict):
    def __missing__(self, key: int) -> bytes:
        return b""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary = stored["model"]["vocab"]
    letters = byte_letters()
    to_byte = {letter: b for b, letter in enumerate(letters)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    token_bytes = _TokenBytes({i: bytes(map(to_byte.__getitem__, t)) for t, i in vocabulary.items()} | {i: t.encode() for t, i in special.items()})
    return Tokenizer(
        byte_ids=np.array([vocabulary[letter] for letter in letters], np.int32),
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int32),
        merged=np.array([vocabulary[a + b] for a, b in pairs], np.int32),
        token_bytes=token_bytes,
        special=special,
    )


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that stored token ids stand for; null becomes an empty text."""

    def texts(lists: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_file)
        return pa.concat_arrays([tokenizer.decode(lists.slice(k, DECODED_TOGETHER)) for k in range(0, len(lists), DECODED_TOGETHER)] or [pa.array([], pa.string())])

    return F.arrow_udf(texts, StringType())(ids)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, token_ids, decoded, restored``: the tokens of each document, the text they
    give back, and whether it equals the document's.

    Every row gives one row, also where ids are null or repeated; null and empty texts have
    no tokens and an empty decoded text.  An empty table gives an empty result, and other
    columns are ignored.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], TOGETHER):
                ids = tokenizer.encode(texts)
                decoded = tokenizer.decode(ids)
                restored = pc.equal(decoded, texts.fill_null(""))
                yield pa.record_batch([batch["id"].slice(done, len(texts)), ids, decoded, restored], ["id", "token_ids", "decoded", "restored"])
                done += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {id_type}, token_ids array<int>, decoded string, restored boolean").withColumnRenamed("id", id_col)
