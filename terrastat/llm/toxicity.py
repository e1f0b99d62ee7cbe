"""Toxicity scores by weak supervision.

1. Word stems that occur far more often in texts labelled toxic are mined from a bounded
   sample of labelled rows.
2. The strongest stems (a lexicon) and some writing patterns vote on every sampled text.  A
   generative model with the true label as its hidden cause estimates how reliable each
   voter is, the given labels included, and which voters are correlated: each depends on
   the label and on the earlier voter with which it agrees most beyond the label.
3. A linear classifier over all mined stems is trained on the model's posterior labels,
   averaged with the given ones, so that the voters can weaken a label but not erase it.
4. Its scores are scaled to probabilities by texts that took no part in the training: on
   these a classifier finds fewer of its stems, and is surer or less sure than it should be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from terrastat.llm.language_id import NO_LETTER
from terrastat.llm.words import find_words, mix, slices, text_bytes

STEM_BYTES = range(3, 13)  # lengths of the stems that are looked at
STEMS = 1500  # most stems that the classifier uses
VOTERS = 40  # stems among the voters
LEAST_TEXTS = 4  # toxic texts in which a stem must occur
LEAST_RATIO = 4.0  # how much more frequent it must be in them
ROUNDS = 10
PENALTY = 2e-5
FOLDS = 3  # parts of the sample that are scored by a model of the others
LEAST_SCALED = 100  # texts of either label from which scores can be scaled
FAR = 6.0  # log odds beyond which a text says no more about the scale

_PLACE = np.random.default_rng(11).integers(0, 2**64, max(STEM_BYTES), np.uint64) | np.uint64(1)


def stem_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, the text number and hash of all stems of that length.

    A stem begins with a word.  In runs of letters that are longer than any stem, such as
    compounds and whole clauses of scripts without spaces, it begins with any letter.
    """
    words = find_words(pc.utf8_lower(texts), NO_LETTER)
    long = words.end - words.start > max(STEM_BYTES)
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[long] + 1] += 1
    change[words.end[long]] -= 1
    further = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8).astype(bool) & ((words.data & 0xC0) != 0x80))
    start = np.concatenate([words.start, further])
    word = np.concatenate([np.arange(len(words.start)), np.searchsorted(words.start, further, "right") - 1])
    text = np.searchsorted(words.first, word, "right") - 1
    size = words.end[word] - start
    total = np.zeros(len(size), np.uint64)
    for k in range(max(STEM_BYTES)):
        alive = size > k
        text, size, total, start = text[alive], size[alive], total[alive], start[alive]
        total = total + (words.data[start + k].astype(np.uint64) + np.uint64(1)) * _PLACE[k]
        if k + 1 in STEM_BYTES:
            yield text, mix(total)


def pattern_votes(texts: pa.Array) -> np.ndarray:
    """Votes of the writing patterns: shouting, exclamations, and very short texts."""
    data, offsets = text_bytes(texts)

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(found)])[offsets])

    capital, size = count((data >= 65) & (data <= 90)), np.maximum(np.diff(offsets), 1)
    return np.stack([capital > 0.3 * size, count(data == 33) > 0.02 * size, size < 60], axis=1)


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of stems (hashes, sorted)."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)  # rules out most other stems at once
        self.maybe[self.stems >> np.uint64(44)] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and stem numbers of all different stems of the model in each text."""
        found = [np.zeros(0, np.int64)]
        for text, stem in stem_hashes(texts) if len(self.stems) else ():
            likely = self.maybe[stem >> np.uint64(44)]
            text, stem = text[likely], stem[likely]
            at = np.minimum(np.searchsorted(self.stems, stem), len(self.stems) - 1)
            found.append((text * len(self.stems) + at)[self.stems[at] == stem])
        return np.divmod(np.unique(np.concatenate(found)), max(len(self.stems), 1))

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        text, stem = self.present(texts)
        return self.bias + np.bincount(text, self.weights[stem], len(texts))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return _sigmoid(self.log_odds(texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def mine_stems(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The stems that mark toxic texts most clearly."""

    def frequency(part: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        kept, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for piece in slices(part):
            for text, stem in stem_hashes(piece):
                if only is not None:
                    stem_known = np.isin(stem, only)
                    text, stem = text[stem_known], stem[stem_known]
                order = np.lexsort((text, stem))
                text, stem = text[order], stem[order]
                new = np.concatenate([[True], (stem[1:] != stem[:-1]) | (text[1:] != text[:-1])])[: len(stem)]
                value, count = np.unique(stem[new], return_counts=True)
                kept.append(value)
                counts.append(count)
        value, inverse = np.unique(np.concatenate(kept), return_inverse=True)
        return value, np.bincount(inverse, np.concatenate(counts), len(value))

    stems, bad = frequency(texts.filter(pa.array(toxic)))
    stems, bad = stems[bad >= LEAST_TEXTS], bad[bad >= LEAST_TEXTS]
    seen, count = frequency(texts.filter(pa.array(~toxic)), stems)
    good = np.zeros(len(stems))
    good[np.searchsorted(stems, seen)] = count
    ratio = (bad / max(toxic.sum(), 1)) / ((good + 0.5) / max((~toxic).sum(), 1))
    strength = np.where(ratio >= LEAST_RATIO, np.log(ratio) * np.sqrt(bad), 0)
    best = np.argsort(-strength, kind="stable")[:STEMS]
    return np.sort(stems[best[strength[best] > 0]])


def posterior_labels(votes: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Probability of the hidden label of each text, from all votes and the given label."""
    votes = np.column_stack([given, votes]).astype(float)
    label = np.where(given, 0.95, 0.05)
    for _ in range(ROUNDS):
        weight = np.stack([1 - label, label])
        mean = weight @ votes / weight.sum(axis=1, keepdims=True)
        # What two voters have in common beyond the label, as a correlation.
        joint = sum((votes * w[:, None]).T @ votes - w.sum() * np.outer(m, m) for w, m in zip(weight, mean))
        spread = np.sqrt(np.maximum(joint.diagonal(), 1e-9))
        agree = np.tril(np.abs(joint) / np.outer(spread, spread), -1)
        odds = np.log((label.mean() + 1e-6) / (1 - label.mean() + 1e-6))
        log_odds = np.full(len(votes), odds)
        for j in range(votes.shape[1]):
            parent = agree[j].argmax()
            cause = votes[:, parent].astype(int) if agree[j, parent] > 0.1 else np.zeros(len(votes), int)
            chance = np.empty((2, 2))
            for y in (0, 1):
                for c in (0, 1):
                    w = weight[y] * (cause == c)
                    chance[y, c] = (w @ votes[:, j] + 0.5 * mean[y, j] + 0.05) / (w.sum() + 0.6)
            yes, no = np.log(chance[1] / chance[0]), np.log((1 - chance[1]) / (1 - chance[0]))
            log_odds += np.where(votes[:, j] == 1, yes[cause], no[cause])
        label = _sigmoid(log_odds)
    return label


def scale(log_odds: np.ndarray, toxic: np.ndarray, row_weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn ``log_odds`` into those of the true share of toxic texts."""
    # Platt's targets: no number of texts makes a label certain.
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    known = np.column_stack([np.clip(log_odds, -FAR, FAR), np.ones(len(log_odds))])
    row_weight, line = row_weight / row_weight.sum(), np.array([1.0, 0.0])
    for _ in range(60):
        chance = _sigmoid(known @ line)
        bend = (known * (row_weight * chance * (1 - chance))[:, None]).T @ known + 1e-6 * np.eye(2)
        move = np.linalg.solve(bend, known.T @ (row_weight * (chance - target)))
        line = line - move / max(1.0, np.abs(move).max() / 2)
    return float(line[0]), float(line[1])


def train(texts: pa.Array, toxic: np.ndarray, row_weight: np.ndarray) -> ToxicityModel:
    """Fit the classifier and scale its scores; ``row_weight`` says how many rows of the corpus
    each text stands for."""
    model = fit(texts, toxic, row_weight)
    if min(toxic.sum(), (~toxic).sum()) < LEAST_SCALED:
        return model
    # Copies of a text share a part.
    part = np.array([crc32(text.as_py().encode()) % FOLDS for text in texts])
    unseen = np.zeros(len(texts))
    for k in range(FOLDS):
        others = fit(texts.filter(pa.array(part != k)), toxic[part != k], row_weight[part != k])
        unseen[part == k] = np.concatenate([*(others.log_odds(piece) for piece in slices(texts.filter(pa.array(part == k)))), np.zeros(0)])
    slope, shift = scale(unseen, toxic, row_weight)
    return ToxicityModel(model.stems, slope * model.weights, slope * model.bias + shift) if slope > 0 else model


def fit(texts: pa.Array, toxic: np.ndarray, row_weight: np.ndarray) -> ToxicityModel:
    """The classifier with its scores as trained."""
    if not len(texts):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    stems = mine_stems(texts, toxic)
    model = ToxicityModel(stems, np.zeros(len(stems)), 0.0)
    present = np.zeros((len(texts), len(stems)), np.float32)
    at = 0
    for part in slices(texts):
        row, column = model.present(part)
        present[at + row, column] = 1
        at += len(part)

    # The lexicon: strong stems that do not just repeat one that votes already.
    gain = present[toxic].sum(axis=0) - 3 * present[~toxic].sum(axis=0) * toxic.sum() / max((~toxic).sum(), 1)
    lexicon: list[int] = []
    for s in np.argsort(-gain, kind="stable"):
        same = present[:, lexicon].T @ present[:, s] if lexicon else np.zeros(1)
        if same.max() < 0.9 * present[:, s].sum():
            lexicon.append(s)
        if len(lexicon) == VOTERS:
            break
    votes = np.hstack([present[:, lexicon], pattern_votes(texts)])
    label = (posterior_labels(votes, toxic) + toxic) / 2

    # Logistic regression with a quadratic penalty, by accelerated gradient steps.
    row, column = np.nonzero(present)
    row_weight = row_weight / row_weight.sum()
    weights, bias = np.zeros(len(stems)), -2.0
    ahead, bias_ahead = weights, bias
    step = 4 / (1 + row_weight @ present.sum(axis=1))
    for k in range(600):
        error = row_weight * (_sigmoid(bias_ahead + np.bincount(row, ahead[column], len(texts))) - label)
        slope = np.bincount(column, error[row], len(stems)) + PENALTY * ahead
        new, new_bias = ahead - step * slope, bias_ahead - step * error.sum()
        pace = k / (k + 3)
        ahead, bias_ahead = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return ToxicityModel(stems, weights, float(bias))


def train_on_sample(docs: DataFrame, labels: DataFrame, texts_per_class: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model to about ``texts_per_class`` whole texts of either label.

    The texts are chosen by a hash of their id.  Rows without a label or text are not used;
    a text with contradictory labels counts as toxic.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    portion = {label: min(1.0, texts_per_class / n) for label, n in sizes.items()}
    chosen = known.where((share < F.when(F.col("toxic") == 1, portion.get(1, 0.0)).otherwise(portion.get(0, 0.0))))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The chosen labels are bounded, so they are sent to the texts.
    sample = texts.join(F.broadcast(chosen.limit(4 * texts_per_class)), "id").limit(4 * texts_per_class).select("text", "toxic").toArrow().combine_chunks()
    toxic = sample["toxic"].to_numpy() == 1
    weight = np.where(toxic, 1 / portion.get(1, 1.0), 1 / portion.get(0, 1.0))
    return train(sample["text"].chunk(0) if sample.num_rows else pa.array([], pa.string()), toxic, weight)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.array(np.concatenate([*(model.score(part) for part in slices(texts)), np.zeros(0)]))

    return F.arrow_udf(score, DoubleType())(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more."""
    return docs.where(toxicity(F.col(text_col), model) < limit)
