"""SentencePiece BPE encoding and decoding with the place of every piece in its text.

1. A text is normalised by the longest entries of the model's compiled character map, and
   every normalised byte keeps the byte of the text that it came from.
2. The normalised text is cut wherever no piece of the vocabulary holds the two neighbouring
   characters, since no merge can cross such a place.  Each different part is merged once: the
   neighbours that make the best-scored piece first, the leftmost of equals.  Characters
   without a piece become their bytes.
3. The ends of the pieces are carried back through the recorded origins to bytes of the text.
"""

from __future__ import annotations

import heapq
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.bpe import gather
from terrastat.llm.words import slices, text_bytes

SPACE = "▁"  # stands for a space in the pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file
BPE = 2  # kind of model
SHORT = 24  # characters of the longest part that is merged by repeated scans
TOGETHER = 1 << 20  # bytes of text that are encoded at a time
KEPT_BYTES = 32 << 20  # about what a worker may hold for the parts it remembers
PART_BYTES = 200  # what a remembered part takes besides its own characters


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and raw values of the fields of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """The compiled character map of a model: a double-array trie and the replacements.

    Each 32-bit unit of the trie holds the byte that leads to it, the offset of its children
    and whether an entry ends there; the unit of an ended entry says where its replacement is.
    """

    def __init__(self, compiled: bytes) -> None:
        (size,) = struct.unpack_from("<I", compiled)
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4)
        self.replacements = compiled[4 + size :]

    def _children(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> np.uint32(10)) << ((unit & np.uint32(512)) >> np.uint32(6))

    def longest(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest entry that ``data`` has at each ``start`` (0: none) and the
        place of its replacement; entries do not go beyond ``end``."""
        length, value = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        live, step = np.arange(len(start)), 0
        node = np.full(len(start), self._children(self.units[:1])[0], np.uint32)
        while len(live := live[start[live] + step < end[live]]):
            byte = data[start[live] + step].astype(np.uint32)
            node[live] ^= byte
            unit = self.units[np.minimum(node[live], len(self.units) - 1)]
            follows = (unit & np.uint32(0x800000FF)) == byte
            live, unit = live[follows], unit[follows]
            node[live] ^= self._children(unit)
            step += 1
            ended = live[(unit >> np.uint32(8)) & np.uint32(1) == 1]
            length[ended] = step
            value[ended] = self.units[node[ended]] & np.uint32(0x7FFFFFFF)
        return length, value

    def replacement(self, place: int) -> bytes:
        return self.replacements[place : self.replacements.index(b"\0", place)]


@dataclass
class Normalised:
    """Texts made ready for merging, one after another.

    ``first[t]:first[t + 1]`` are the bytes of text t in ``data``, and ``origin`` has for each
    byte, and for the end of each text, the byte of the text it stands for: that of byte i of
    text t is ``origin[i + t]``.  Without ``origin``, only the leading space was added.
    """

    data: bytes
    first: np.ndarray
    origin: np.ndarray | None

    def places(self, at: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Bytes of the texts that the bytes ``at`` of texts ``text`` stand for."""
        return self.origin[at + text]


@dataclass
class Model:
    """Vocabulary and normalisation rules of one model file."""

    pieces: list[str]
    kinds: list[int]
    scores: list[float]
    character_map: CharacterMap | None
    leading_space: bool
    single_spaces: bool

    def __post_init__(self) -> None:
        normal = [i for i, kind in enumerate(self.kinds) if kind == NORMAL]
        text = [p.replace(SPACE, " ") for p in self.pieces]
        self.ids = {text[i]: i for i in normal}
        # Pieces of equal score share a rank, so that the leftmost is merged first.
        ranks = {s: r for r, s in enumerate(sorted({self.scores[i] for i in normal}, reverse=True))}
        self.rank = {text[i]: ranks[self.scores[i]] for i in normal if len(text[i]) > 1}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == BYTE}

        letters = {c: k for k, c in enumerate(sorted(set("".join(self.rank))), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        self.letter[ord(SPACE)] = self.letter[ord(" ")]
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for piece in self.rank:
            for a, b in zip(piece, piece[1:]):
                self.joined[letters[a], letters[b]] = True

        surface = {NORMAL: lambda i: text[i].encode(), UNKNOWN: lambda i: " ⁇ ".encode(), BYTE: lambda i: bytes([int(self.pieces[i][3:5], 16)])}
        shown = [surface.get(kind, lambda i: b"")(i) for i, kind in enumerate(self.kinds)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_start = np.cumsum([0, *map(len, shown), 0])
        self.silent = np.array([*(not s for s in shown), True])
        self.spaced = np.array([*(kind == NORMAL and s.startswith(b" ") for kind, s in zip(self.kinds, shown)), False])
        self.forget()

    def forget(self) -> None:
        """Drop the remembered parts."""
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # the next number for a new part
        self.tokens, self.widths, self.start = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.held = 0  # bytes

    def normalise(self, texts: pa.Array) -> Normalised:
        """Apply the character map, treat white space as the model asks, and mark the start."""
        data, offsets = text_bytes(texts)
        if not self.character_map and not self.single_spaces:
            raw, lead = data.tobytes(), b" " if self.leading_space else b""
            some = offsets[1:] > offsets[:-1]
            joined = b"".join([lead + raw[a:b] for a, b in zip(offsets[:-1][some].tolist(), offsets[1:][some].tolist())])
            return _Shifted(joined, offsets + len(lead) * np.concatenate([[0], np.cumsum(some)]), None, len(lead))
        replaced = self._replacements(data, offsets)
        parts, origins, size = [], [], [0]
        for k, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text, origin = self._normalise_one(data[lo:hi], [(at - lo, n, new) for at, n, new in replaced.get(k, ())])
            parts.append(text.tobytes())
            origins.append(origin)
            size.append(len(text))
        return Normalised(b"".join(parts), np.cumsum(size), np.concatenate([*origins, np.zeros(0, np.int64)]))

    def _replacements(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, bytes]]]:
        """What the character map replaces in each text: place, length and replacement."""
        found: dict[int, list[tuple[int, int, bytes]]] = defaultdict(list)
        if self.character_map:
            start = np.flatnonzero((data & 0xC0) != 0x80)
            text = np.searchsorted(offsets, start, "right") - 1
            length, value = self.character_map.longest(data, start, offsets[text + 1])
            hit, after = np.flatnonzero(length), 0
            for at, n, place, k in zip(start[hit].tolist(), length[hit].tolist(), value[hit].tolist(), text[hit].tolist()):
                if at >= after:  # not inside the entry before
                    found[k].append((at, n, self.character_map.replacement(place)))
                    after = at + n
        return found

    def _normalise_one(self, data: np.ndarray, replaced: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """One normalised text and the origin of each of its bytes and of its end."""
        parts, origins, done = [], [], 0
        for at, n, new in replaced:
            parts += [data[done:at], np.frombuffer(new, np.uint8)]
            origins += [np.arange(done, at), np.full(len(new), at)]
            done = at + n
        text = np.concatenate([*parts, data[done:]])
        origin = np.concatenate([*origins, np.arange(done, len(data) + 1)])
        if self.single_spaces:
            solid = np.flatnonzero(text != 32)
            last = solid[-1] + 1 if len(solid) else 0
            kept = np.flatnonzero((text[:last] != 32) | (np.concatenate([[32], text[: max(last - 1, 0)]])[:last] != 32))
            text, origin = text[kept], origin[np.append(kept, last)]
        if self.leading_space and len(text):
            text, origin = np.concatenate([[np.uint8(32)], text]), np.concatenate([origin[:1], origin])
        return text, origin

    def _merge(self, part: str) -> list[str]:
        """The pieces and single characters that ``part`` ends up as."""
        pieces, rank, none = list(part), self.rank.get, len(self.pieces)
        if len(pieces) > SHORT:
            return self._merge_long(pieces)
        ranks = [rank(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(pieces[i - 1] + pieces[i], none)
            if i < len(ranks):
                ranks[i] = rank(pieces[i] + pieces[i + 1], none)
        return pieces

    def _merge_long(self, pieces: list[str]) -> list[str]:
        """The same with a heap, in nearly linear time."""
        rank, size = self.rank.get, len(pieces)
        following, previous = [*range(1, size + 1)], [*range(-1, size - 1)]
        heap = [(r, i, 2) for i in range(size - 1) if (r := rank(pieces[i] + pieces[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, length = heapq.heappop(heap)
            j = following[i]
            if not pieces[i] or j == size or len(pieces[i]) + len(pieces[j]) != length:
                continue  # one of the two has grown since
            pieces[i], pieces[j] = pieces[i] + pieces[j], ""
            following[i] = following[j]
            if following[j] < size:
                previous[following[j]] = i
            for a, b in ((previous[i], i), (i, following[i])):
                if a >= 0 and b < size and (r := rank(pieces[a] + pieces[b])) is not None:
                    heapq.heappush(heap, (r, a, len(pieces[a]) + len(pieces[b])))
        return [p for p in pieces if p]

    def _learn(self, parts: list[str]) -> None:
        """Merge new parts and remember them after the known ones."""
        tokens, widths, sizes, ids = [], [], [], self.ids.get
        for part in parts:
            before = len(tokens)
            for piece in self._merge(part):
                if (i := ids(piece)) is not None:
                    tokens.append(i)
                    widths.append(len(piece))
                else:  # the last byte stands for the whole character
                    raw = piece.encode()
                    tokens += [self.byte_ids[b] for b in raw]
                    widths += [0] * (len(raw) - 1) + [1]
            sizes.append(len(tokens) - before)
        self.tokens = np.concatenate([self.tokens, np.array(tokens, np.int32)])
        self.widths = np.concatenate([self.widths, np.array(widths, np.int32)])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes)])
        self.held += PART_BYTES * len(parts) + 8 * len(tokens)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Token ids of each text, and the bytes of the text between which each piece lies:
        piece k covers the bytes from ``bounds[k]`` to ``bounds[k + 1]``."""
        if self.held > KEPT_BYTES:
            self.forget()
        ready = self.normalise(texts)
        joined = ready.data.decode()
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        joined = joined.replace(SPACE, " ")
        byte_at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        first = np.searchsorted(byte_at, ready.first)  # first character of each text

        letter = self.letter[points]
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = ~self.joined[letter[:-1], letter[1:]]
        cut[first] = True
        cuts = np.flatnonzero(cut) if len(points) else np.zeros(1, np.int64)
        edges, before = cuts.tolist(), len(self.known)
        part = np.fromiter(map(self.known.__getitem__, [joined[a:b] for a, b in zip(edges, edges[1:])]), np.int64, len(edges) - 1)
        if len(self.known) > before:
            self._learn(list(self.known)[before:])
        ids, size = gather(self.tokens, self.start[part], self.start[part + 1])
        widths, _ = gather(self.widths, self.start[part], self.start[part + 1])

        token_end = np.concatenate([[0], np.cumsum(size)])
        offsets = token_end[np.searchsorted(cuts, first)]
        count = np.diff(offsets)
        # One bound more than tokens for each text with tokens; the first is where it begins.
        text = np.repeat(np.arange(len(texts)), count)
        ends = ready.places(byte_at[np.cumsum(widths)], text)
        filled = count > 0
        bound_offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        bounds = np.empty(len(ids) + int(filled.sum()), np.int32)
        bounds[np.arange(len(ids)) + np.cumsum(filled)[text]] = ends
        bounds[bound_offsets[:-1][filled]] = ready.places(ready.first[:-1][filled], np.flatnonzero(filled))
        return (
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
            pa.ListArray.from_arrays(pa.array(bound_offsets, pa.int32()), pa.array(bounds)),
        )

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The text of each list of tokens, without the leading space that encoding adds.

        Bytes that are no UTF-8 become U+FFFD, unknown pieces " ⁇ "; null lists and numbers
        outside the vocabulary give no text.
        """
        tokens = pa.array([t or [] for t in tokens.to_pylist()], pa.list_(pa.int32())) if tokens.null_count else tokens
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        ids = np.where((ids < 0) | (ids >= len(self.pieces)), len(self.pieces), ids)
        lists = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        if self.silent[ids].any():
            heard = ~self.silent[ids]
            lists, ids = np.concatenate([[0], np.cumsum(heard)])[lists], ids[heard]
        start, end = self.shown_start[ids], self.shown_start[ids + 1]
        if self.leading_space:
            leads = lists[:-1][lists[:-1] < lists[1:]]
            start[leads] += self.spaced[ids[leads]]
        data, size = gather(self.shown, start, end)
        offsets = np.concatenate([[0], np.cumsum(size)])[lists]
        raw = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # some text ends or begins inside a character
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


@dataclass
class _Shifted(Normalised):
    """Texts that only got a leading space of ``lead`` bytes."""

    lead: int

    def places(self, at: np.ndarray, text: np.ndarray) -> np.ndarray:
        return np.maximum(at - self.first[text] - self.lead, 0)


@lru_cache(maxsize=2)
def load_model(path: str) -> Model:
    """Read a SentencePiece BPE model with byte pieces.

    Other kinds of models, and pieces that the user defined or left unused, are an error.
    """
    with open(path, "rb") as file:
        stored = list(fields(file.read()))
    kinds, pieces, scores = [], [], []
    for number, value in stored:
        if number == 1:
            piece = dict(fields(value))
            pieces.append(piece[1].decode())
            scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            kinds.append(piece.get(3, NORMAL))
    trainer = next((dict(fields(v)) for n, v in stored if n == 2), {})
    rules = next((dict(fields(v)) for n, v in stored if n == 3), {})
    if trainer.get(3) != BPE or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or kinds.count(BYTE) != 256:
        raise ValueError(f"{path} is not a BPE model with byte pieces")
    return Model(pieces, kinds, scores, CharacterMap(rules[2]) if rules.get(2) else None, bool(rules.get(3, 1)), bool(rules.get(4, 1)))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, token_ids, bounds, decoded``: the pieces of each document, where each of them
    lies, and the text they give back.

    Piece k stands for the bytes of the UTF-8 text from ``bounds[k]`` to ``bounds[k + 1]``.
    Every row gives one row, also where ids are null or repeated; null and empty texts have
    no pieces, no bounds and an empty decoded text.  An empty table gives an empty result,
    and other columns are ignored.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], TOGETHER):
                ids, bounds = model.encode(texts)
                yield pa.record_batch([batch["id"].slice(done, len(texts)), ids, bounds, model.decode(ids)], ["id", "token_ids", "bounds", "decoded"])
                done += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {id_type}, token_ids array<int>, bounds array<int>, decoded string").withColumnRenamed("id", id_col)
