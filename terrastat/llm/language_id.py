"""Language identification with unigram models over the pieces of a public vocabulary.

For each language the model holds a probability for every piece.  A word's likelihood is the
sum over all ways to cut it into pieces of the product of the pieces' probabilities, which
a forward pass over its bytes computes; a text's likelihood is the product over its words.
The probabilities are fitted by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrastat.llm.words import Words, find_words, slices

PIECE_BYTES = 8  # longest piece, so that one 64-bit number holds it
WORD_BYTES = 48  # longer words are cut into runs of this length
SCALE = 20  # each byte's share of a likelihood is multiplied by 2 ** SCALE, so that none becomes 0
ROUNDS = 3  # of expectation maximisation
SMOOTHING = 0.05  # occurrences that each piece has in each language beforehand
# Lower-case letters and all bytes of letters beyond ASCII are parts of words.
NO_LETTER = ~np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])


def piece_keys(vocabulary_file: str) -> np.ndarray:
    """The letter pieces of a rank file (base64 piece and rank on each line) as sorted numbers."""
    with open(vocabulary_file, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    usable = {p for p in pieces if 0 < len(p) <= PIECE_BYTES and not NO_LETTER[list(p)].any()}
    usable |= {bytes([b]) for b in np.flatnonzero(~NO_LETTER)}
    return np.sort(np.array([int.from_bytes(p, "big") for p in usable], np.uint64))


@dataclass
class UnigramModels:
    """``chance[p, l]`` is the probability of piece p in language l."""

    keys: np.ndarray
    languages: list[str]
    chance: np.ndarray

    def _scaled(self) -> np.ndarray:
        """``chance`` times ``2 ** SCALE`` for each byte of the piece, and the impossible piece."""
        size = 1 + sum((self.keys >= np.uint64(1 << 8 * k)).astype(int) for k in range(1, PIECE_BYTES))
        return np.vstack([np.ldexp(self.chance, SCALE * size[:, None]), np.zeros(len(self.languages))])

    def _lattice(self, letters: np.ndarray) -> np.ndarray:
        """Number of the piece of k + 1 bytes that ends with each byte of each word; an unknown
        one has the number of the last, impossible piece."""
        found = np.full((*letters.shape, PIECE_BYTES), len(self.keys), np.int32)
        key = np.zeros(letters.shape, np.uint64)
        for k in range(min(PIECE_BYTES, letters.shape[1])):
            key[:, k:] |= letters[:, : letters.shape[1] - k].astype(np.uint64) << np.uint64(8 * k)
            at = np.searchsorted(self.keys, key[:, k:])
            at[at == len(self.keys)] = 0
            found[:, k:, k] = np.where(self.keys[at] == key[:, k:], at, len(self.keys))
        return found

    def _forward(self, lattice: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Total scaled probability of all segmentations of the first i bytes, for every i."""
        words, width, _ = lattice.shape
        reach = np.zeros((width + 1, words, chance.shape[1]))
        reach[0] = 1
        for i in range(1, width + 1):
            for k in range(min(i, PIECE_BYTES)):
                reach[i] += reach[i - 1 - k] * chance[lattice[:, i - 1, k]]
        return reach

    def _blocks(self, words: Words, which: np.ndarray):
        """Words of one length at a time as rows of bytes."""
        size = words.end[which] - words.start[which]
        order = np.argsort(size, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
            for k in range(0, len(part), 8192):
                rows = part[k : k + 8192]
                yield rows, words.data[words.start[which[rows]][:, None] + np.arange(size[rows[0]])]

    def word_scores(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Log-likelihood of the words ``which`` in each language."""
        chance = self._scaled()
        out = np.empty((len(which), len(self.languages)))
        for rows, letters in self._blocks(words, which):
            out[rows] = np.log(self._forward(self._lattice(letters), chance)[-1]) - letters.shape[1] * SCALE * np.log(2)
        return out

    def fit(self, words: Words, counts: np.ndarray) -> None:
        """One round: piece probabilities from their expected number in ``counts`` (by word
        and language) of the given words."""
        chance = self._scaled()
        expected = np.zeros_like(chance)
        for rows, letters in self._blocks(words, np.arange(len(counts))):
            lattice = self._lattice(letters)
            forward = self._forward(lattice, chance)
            width = letters.shape[1]
            backward = np.zeros_like(forward)
            backward[width] = counts[rows] / forward[width]
            for i in range(width, 0, -1):
                for k in range(min(i, PIECE_BYTES)):
                    piece = lattice[:, i - 1, k]
                    use = chance[piece] * backward[i]
                    backward[i - 1 - k] += use
                    use *= forward[i - 1 - k]
                    for n in range(len(self.languages)):
                        expected[:, n] += np.bincount(piece, use[:, n], len(expected))
        expected = expected[:-1] + SMOOTHING
        self.chance = expected / expected.sum(axis=0)


def letter_words(texts: pa.Array) -> Words:
    """The words of lower-case texts, none longer than ``WORD_BYTES``."""
    words = find_words(texts, NO_LETTER)
    runs = (words.end - words.start - 1) // WORD_BYTES + 1
    if len(runs) and runs.max() > 1:
        first = np.concatenate([[0], np.cumsum(runs)])
        step = (np.arange(first[-1]) - np.repeat(first[:-1], runs)) * WORD_BYTES
        start = np.repeat(words.start, runs) + step
        end = np.minimum(start + WORD_BYTES, np.repeat(words.end, runs))
        words = Words(words.data, start, end, first[words.first])
    return words


def train(texts: pa.Array, languages: list[str], vocabulary_file: str) -> UnigramModels:
    """Fit the models to lower-case texts and the language of each."""
    keys, names = piece_keys(vocabulary_file), sorted(set(languages))
    models = UnigramModels(keys, names, np.full((len(keys), len(names)), 1 / len(keys)))
    words = letter_words(texts)
    _, which, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
    language = np.repeat(np.array([names.index(n) for n in languages], np.int64), np.diff(words.first))
    counts = np.bincount(inverse * len(names) + language, minlength=len(which) * len(names)).reshape(len(which), len(names))
    distinct = Words(words.data, words.start[which], words.end[which], words.first)
    for _ in range(ROUNDS if len(which) else 0):
        models.fit(distinct, counts)
    return models


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def train_on_sample(docs: DataFrame, vocabulary_file: str, texts_per_language: int = 800, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> UnigramModels:
    """Fit the models to about ``texts_per_language`` whole texts of each language.

    The texts are chosen by a hash of their id, so the choice does not depend on the order
    of the rows.  Rows without a language or text are not used.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = [(F.col("lang") == lang) & (share < texts_per_language / count) for lang, count in sizes.items()]
    wanted = reduce(or_, chosen, F.lit(False))
    sample = known.where(wanted).limit(2 * texts_per_language * max(1, len(sizes))).select(_lower(F.col("text")).alias("text"), "lang").toArrow()
    texts = pa.concat_arrays(sample["text"].chunks or [pa.array([], pa.string())])
    return train(texts, sample["lang"].to_pylist(), vocabulary_file)


def identify(docs: DataFrame, models: UnigramModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the posterior probability of the predicted language, with all languages
    equally likely beforehand.  A null text, one without letters, and any text when no
    language was learned, is ``und`` with score 0.  Equal scores go to the first language
    in alphabetical order.  Other columns are ignored.
    """

    @F.arrow_udf(StructType().add("lang", "string").add("score", "double"))
    def predict(texts: pa.Array) -> pa.Array:
        language, score = [], []
        for part in slices(texts, 8 << 20):
            words = letter_words(part)
            _, which, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
            text_of = np.repeat(np.arange(len(part)), np.diff(words.first))
            total = np.stack([np.bincount(text_of, scores, len(part)) for scores in models.word_scores(words, which)[inverse].T], axis=1)
            weight = np.exp(total - total.max(axis=1, keepdims=True))
            best = weight.argmax(axis=1)
            language += [models.languages[b] for b in best]
            score.append(1 / weight.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(np.concatenate([*score, np.zeros(0)]))], ["lang", "score"])

    text = F.col(text_col)
    if not models.languages:
        return docs.select(F.col(id_col), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = docs.select(F.col(id_col), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"), predict(_lower(text)).alias("p"))
    return found.select(id_col, F.when(F.col("letters"), F.col("p.lang")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("p.score")).otherwise(0.0).alias("score"))
