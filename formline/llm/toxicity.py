"""A convolutional text classifier for toxic documents, trained in numpy.

A word's vector is the sum of two: one of the whole word and one of its first letters,
which inflected forms share.  Both are hashed to 32 bits and looked up in a table of
embeddings; what training never used has the zero vector.  Filters of several widths run
over the word vectors, each keeps its maximum over the whole text, and a linear layer
turns the maxima into one number.  Thresholds are calibrated for each language, which is
recognised from the text's own function words, and shift the score so that 0.7 is the
threshold in all.  The fewer toxic examples a language has, the closer its threshold lies
to the one for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.llm.decontaminate import words_of
from formline.llm.texts import offsets, slices

WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 8
STEM_LETTERS = 5
DECISION = 0.7
# The general threshold counts as much as so many toxic examples of a language.
GENERAL_WEIGHT = 10
# Most labelled rows that training takes; the whole texts of these rows go to the driver.
MAX_TRAINING_ROWS = 12_000

# Frequent function words by which a text's language is recognised.
LANGUAGE_WORDS = {
    "en": "the of and to is that it for on was with by this are from",
    "fr": "le les et des du une dans pour qui sur est au pas par ce",
    "de": "der die und den von das nicht mit sich auf dem ein ist zu im",
    "es": "el los las y del que por con para una su al lo como se",
}


def _beginning(word: bytes) -> bytes:
    """The first letters of a word in UTF-8."""
    head = word[:STEM_LETTERS]
    return head if head.isascii() else word[:4 * STEM_LETTERS].decode(errors="ignore")[:STEM_LETTERS].encode()


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words and of their beginnings, and where each text starts.

    A text without words counts as one blank.
    """
    split = [words_of(text) or [b""] for text in texts]
    starts = offsets([len(words) for words in split])
    hashes = np.empty((starts[-1], 2), np.uint32)
    hashes[:, 0] = np.fromiter((crc32(w) for words in split for w in words), np.uint32, starts[-1])
    hashes[:, 1] = np.fromiter((crc32(_beginning(w), 1) for words in split for w in words), np.uint32, starts[-1])
    return hashes, starts


@dataclass
class ToxicityModel:
    """Weights of the classifier; ``thresholds`` has one logit a language and one for none."""

    words: np.ndarray  # sorted hashes of words and beginnings with a vector
    vectors: np.ndarray  # one row a hash, and a last row of zeros for all others
    filters: list[np.ndarray]  # for each width: (width, dimensions, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """The vector row of each hash."""
        at = np.searchsorted(self.words, hashes)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == hashes[known]
        return np.where(known, at, len(self.words)).astype(np.int32)

    def features(self, rows: np.ndarray, starts: np.ndarray, places: bool = False):
        """Each text's largest value of every filter, and on request where it lies."""
        # Blanks after each text keep windows from reaching into the next.
        gap = max(WIDTHS) - 1
        n = len(starts) - 1
        shift = np.repeat(np.arange(n) * gap, np.diff(starts))
        padded = np.full((len(rows) + n * gap, 2), len(self.words), np.int32)
        padded[np.arange(len(rows)) + shift] = rows
        first = starts[:-1] + np.arange(n) * gap
        last = starts[1:] + np.arange(n) * gap
        vectors = self.vectors[padded[:, 0]] + self.vectors[padded[:, 1]]
        best, where = [], []
        for filters in self.filters:
            values = sum(vectors[j:len(padded) - gap + j] @ filters[j] for j in range(len(filters)))
            if places:
                at = np.stack([a + values[a:b].argmax(axis=0) for a, b in zip(first, last)])
                where.append(at)
                best.append(np.take_along_axis(values, at, axis=0))
            else:
                bounds = np.stack([first, last], axis=1).ravel()
                bounds = bounds[:-1] if bounds[-1] >= len(values) else bounds
                best.append(np.maximum.reduceat(values, bounds, axis=0)[::2])
        hidden = np.maximum(np.concatenate(best, axis=1) + self.bias, 0)
        return (hidden, where, padded) if places else hidden

    def logits(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.features(self.rows_of(hashes), starts) @ self.out + self.out_bias

    def scores(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the language's threshold lies at ``DECISION``."""
        margin = self.logits(hashes, starts) - self.thresholds[languages(hashes, starts)]
        return 1 / (1 + np.exp(-np.clip(margin + np.log(DECISION / (1 - DECISION)), -30, 30)))


def languages(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The language with most function words in each text; the count of languages if none has any."""
    marks = {crc32(w.encode()): k for k, words in enumerate(LANGUAGE_WORDS.values()) for w in words.split()}
    hashes = hashes[:, 0]
    known = np.array(sorted(marks), dtype=np.uint32)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[at] == hashes)
    language = np.array([marks[int(h)] for h in known])[at[hit]]
    count, n = len(LANGUAGE_WORDS), len(starts) - 1
    text = np.searchsorted(starts, hit, "right") - 1
    votes = np.bincount(text * count + language, minlength=n * count).reshape(n, count)
    return np.where(votes.any(axis=1), votes.argmax(axis=1), count)


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that gives the best F1."""
    order = np.argsort(-logits, kind="stable")
    z, hits = logits[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(z) + 1) + labels.sum())
    f1[:-1][z[:-1] == z[1:]] = -1  # equal logits cannot be told apart
    k = int(np.argmax(f1))
    return float((z[k] + z[k + 1]) / 2) if k + 1 < len(z) else float(z[k] - 1)


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 64,
        rate: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Train on word hashes of whole texts; every fifth text only calibrates thresholds."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, used = order[::5], np.delete(order, np.s_[::5])
    # Words of a single text teach nothing about others.
    seen, in_texts = np.unique(np.concatenate([np.unique(texts[i]) for i in used] or [np.zeros(0, np.uint32)]),
                               return_counts=True)
    words = seen[in_texts > 1].astype(np.uint32)
    size = FILTERS * len(WIDTHS)
    model = ToxicityModel(
        words, np.zeros((len(words) + 1, DIMENSIONS), np.float32),
        [rng.normal(0, 0.5, (k, DIMENSIONS, FILTERS)).astype(np.float32) for k in WIDTHS],
        np.full(size, 0.1, np.float32), rng.normal(0, 0.5, size).astype(np.float32), -2.0,
        np.zeros(len(LANGUAGE_WORDS) + 1))
    rows = {i: model.rows_of(texts[i]) for i in used}
    weights = [model.vectors, *model.filters, model.bias, model.out]
    steps = [np.full_like(w, 1e-3) for w in weights]
    positive = max(1, labels[used].sum())
    lift = min(5.0, (len(used) - positive) / positive) if len(used) else 1.0

    def update(k: int, gradient: np.ndarray, at=slice(None)) -> None:
        steps[k][at] += gradient * gradient
        weights[k][at] -= rate * gradient / np.sqrt(steps[k][at])

    for _ in range(epochs):
        rng.shuffle(used)
        for chosen in np.array_split(used, max(1, len(used) // batch)):
            if not len(chosen):
                continue
            hidden, where, padded = model.features(
                np.concatenate([rows[i] for i in chosen]), offsets([len(rows[i]) for i in chosen]), places=True)
            y = labels[chosen]
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.out_bias, -30, 30)))
            error = ((p - y) * np.where(y > 0, lift, 1.0) / len(chosen)).astype(np.float32)
            back = error[:, None] * model.out * (hidden > 0)
            touched, moves, turned = [], [], []
            for k, filters in enumerate(model.filters):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                turn = np.empty_like(filters)
                for j in range(len(filters)):
                    row = padded[where[k] + j]
                    turn[j] = np.einsum("df,dfwe->ef", part, model.vectors[row])
                    touched.append(row.ravel())
                    moves.append(np.repeat((part[:, :, None] * filters[j].T).reshape(-1, DIMENSIONS), 2, axis=0))
                turned.append(turn)
            touched, place = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(total, place, np.concatenate(moves))
            total[touched == len(words)] = 0  # blanks and unknown words stay zero
            update(0, total, touched)
            for k, turn in enumerate(turned):
                update(1 + k, turn)
            update(len(weights) - 2, back.sum(axis=0))
            update(len(weights) - 1, error @ hidden)
            model.out_bias -= rate * float(error.sum())
    if len(held):
        hashes, starts = np.concatenate([texts[i] for i in held]), offsets([len(texts[i]) for i in held])
        logits, tongue, y = model.logits(hashes, starts), languages(hashes, starts), labels[held]
        model.thresholds[:] = _threshold(logits, y) if y.any() else logits.max() + 1
        for k in range(len(LANGUAGE_WORDS)):
            own = tongue == k
            if n := y[own].sum():
                model.thresholds[k] += n / (n + GENERAL_WEIGHT) * (_threshold(logits[own], y[own]) - model.thresholds[k])
    used_words = model.vectors[:-1].any(axis=1)
    model.words, model.vectors = words[used_words], model.vectors[np.append(used_words, True)]
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``usable`` is a condition on the id that labelled rows must meet.  Null labels and
    null ids are left out.  Without any labelled row every text scores below the threshold.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    marked = marked if usable is None else marked.where(usable)
    sample = (marked.select(id_col, F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))

    @F.arrow_udf(T.BinaryType())
    def words(column: pa.Array) -> pa.Array:
        return pa.array([hashed_words([text])[0].tobytes() for part in slices(column) for text in part], pa.binary())

    named = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    rows = (named.join(F.broadcast(sample), id_col)  # at most ``max_rows`` narrow rows
            .select(id_col, "label", words("text").alias("words")).toArrow()
            .sort_by([(id_col, "ascending"), ("words", "ascending")]))
    texts = [np.frombuffer(w, np.uint32).reshape(-1, 2) for w in rows["words"].to_pylist()]
    return fit(texts, np.array(rows["label"].to_pylist(), dtype=np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the score of every whole text, 0 to 1; ``DECISION`` or more means toxic.

    Null and empty texts get the score of a text without words.  Only the text counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shared.value.scores(*hashed_words(texts)) for texts in slices(column)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return docs.withColumn(into, score.asNondeterministic()(F.col(f"`{text_col}`")))
