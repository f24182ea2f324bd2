"""Text scores from a log-bilinear neural language model.

The most frequent words are units of their own; all others fall into classes by their
endings.  The model predicts the next unit and then the word inside it, both from the two
words before: the score of a unit is the product of its vector with the sum of the
context vectors, plus a bias, and a class is halved by such scores until one word is
left.  Every word that occurs often enough to learn from has vectors of its own, so the
vocabulary grows with the corpus while a prediction's cost grows with its logarithm.
Rarer words of a class share vectors and are told apart by their counts.

Every task trains on its own part of the corpus, units by noise-contrastive estimation,
and the weights are averaged, so all training text counts.  Scoring normalises over all
units with batched matrix products, so probabilities of all words, an unknown one per
class included, add up to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formline.llm.texts import offsets, slices
from formline.operators.ordering import materialize

WORD_UNITS, CLASSES, DIMENSIONS = 127, 128, 16
UNITS = 1 + WORD_UNITS + CLASSES  # unit 0 is the end of a text
NOISE, BATCH, RATE = 64, 4096, 0.14
# Tokens that one training task learns from; each task sends the vectors of the words it saw.
TASK_TOKENS = 5_000_000
# Words that occur so often have vectors of their own and are sent to every task.
OWN_COUNT = 20
# So are words with at least this share of all tokens: a million at most.
COMMON_SHARE = 1e-6
# Where sums of squared gradients begin for single words and choices.
OWN_SQUARE = 1 / BATCH**2
_COUNTER_WORDS = 500_000
_ROWS = 10_000
_CACHED = 128  # contexts whose scores fit a core's cache
_HASH_SEED = 42
END = b""

_PARTS = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()),
                    ("log_model", pa.float64()), ("rare", pa.list_(pa.int64()))])


def class_of(word: bytes) -> int:
    """The unit of a word without a unit of its own."""
    return 1 + WORD_UNITS + crc32(word[-2:]) % CLASSES


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``first`` on, as many as its size, end to end."""
    return np.arange(sizes.sum()) + np.repeat(first - offsets(sizes)[:-1], sizes)


@dataclass
class Tree:
    """Leaves in order of their units; each unit is halved by weight down to single leaves.

    A choice has the number of the first leaf on its right side.
    """

    unit: np.ndarray  # of each leaf
    starts: np.ndarray  # where each leaf's choices begin, and the end of the last
    choices: np.ndarray
    bias: np.ndarray  # log odds of the right side by weight alone

    @classmethod
    def halved(cls, unit: np.ndarray, weight: np.ndarray) -> Tree:
        """``unit`` is sorted and names every unit."""
        ends = np.append(0.0, np.cumsum(weight))
        low, high = (np.searchsorted(unit, np.arange(UNITS), side) for side in ("left", "right"))
        leaves, choices, bias = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(unit))
        while (wide := high - low > 1).any():
            low, high = low[wide], high[wide]
            middle = np.clip(np.searchsorted(ends, (ends[low] + ends[high]) / 2), low + 1, high - 1)
            bias[middle] = np.log((ends[high] - ends[middle]) / (ends[middle] - ends[low]))
            leaves.append(_ranges(low, high - low))
            choices.append(np.repeat(middle, high - low))
            low, high = np.append(low, middle), np.append(middle, high)
        leaf = np.concatenate(leaves)
        order = np.argsort(leaf, kind="stable")
        return cls(unit, offsets(np.bincount(leaf, minlength=len(unit))),
                   np.concatenate(choices)[order].astype(np.int32), bias)

    def paths(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to the leaves: whose they are, their numbers and whether they go right."""
        first = self.starts[leaf]
        sizes = self.starts[leaf + 1] - first
        whose = np.repeat(np.arange(len(leaf)), sizes)
        choice = self.choices[_ranges(first, sizes)]
        return whose, choice, leaf[whose] >= choice


@dataclass
class Model:
    """Weights of the network: rows of all units, then of all leaves or, in the last two, choices."""

    before: np.ndarray  # context vectors of the last word
    earlier: np.ndarray  # context vectors of the one before it
    after: np.ndarray  # vectors of the predicted unit and of the choices inside it
    bias: np.ndarray
    tree: Tree

    @classmethod
    def start(cls, shares: np.ndarray, seed: int = 3, tree: Tree | None = None) -> Model:
        """Predictions by shares alone; without a tree each unit is one leaf."""
        tree = tree or Tree.halved(np.arange(UNITS), shares)
        draw = np.random.default_rng(seed).normal
        own = np.zeros((len(tree.unit), DIMENSIONS))
        return cls(*(np.concatenate([draw(0, 0.1, (UNITS, DIMENSIONS)), own]).astype(np.float32) for _ in range(3)),
                   np.append(np.log(shares), tree.bias).astype(np.float32), tree)

    def contexts(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """The sum of the vectors of two leaves and their units."""
        unit = self.tree.unit
        total = self.before.take(unit[last], axis=0)
        total += self.before.take(UNITS + last, axis=0)
        total += self.earlier.take(unit[earlier], axis=0)
        total += self.earlier.take(UNITS + earlier, axis=0)
        return total

    def log_probabilities(self, last: np.ndarray, earlier: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each leaf in its context, normalised over all leaves."""
        size = len(self.tree.unit)
        contexts, which = np.unique(last * size + earlier, return_inverse=True)
        vectors = self.contexts(contexts // size, contexts % size)
        log_sum = np.empty(len(contexts))
        after, bias = self.after[:UNITS].T, self.bias[:UNITS]
        for k in range(0, len(contexts), _CACHED):
            scores = vectors[k:k + _CACHED] @ after
            scores += bias
            top = scores.max(axis=1)
            scores -= top[:, None]
            log_sum[k:k + _CACHED] = top + np.log(np.exp(scores, out=scores).sum(axis=1))
        unit = self.tree.unit[leaf]
        logs = np.einsum("ij,ij->i", vectors[which], self.after[unit]) + self.bias[unit] - log_sum[which]
        for k in range(0, len(leaf), BATCH):
            whose, choice, right = self.tree.paths(leaf[k:k + BATCH])
            odds = np.einsum("ij,ij->i", vectors[which[k:k + BATCH]][whose], self.after[UNITS + choice])
            odds += self.bias[UNITS + choice]
            logs[k:k + BATCH] -= np.bincount(whose, np.logaddexp(np.float32(0), np.where(right, -odds, odds)),
                                             len(leaf[k:k + BATCH]))
        return logs


def _logistic(odds: np.ndarray) -> np.ndarray:
    """The probabilities of some log odds, in their place."""
    np.clip(odds, -30, 30, out=odds)
    np.negative(odds, out=odds)
    np.exp(odds, out=odds)
    odds += 1
    return np.reciprocal(odds, out=odds)


class Learner:
    """Gradient steps that shrink as a weight's gradients add up."""

    def __init__(self, model: Model, shares: np.ndarray, seed: int = 11):
        self.model, self.rng = model, np.random.default_rng(seed)
        self.log_noise = np.log(NOISE * shares).astype(np.float32)
        self.cumulative = np.cumsum(shares)
        self.weights = [model.before, model.earlier, model.after, model.bias[:, None]]
        self.squares = [np.full_like(w, 1e-4) for w in self.weights]
        for square in self.squares:
            square[UNITS:] = OWN_SQUARE  # a single word's part in a batch is small
        vectors = np.zeros_like(model.after)  # of zeros between steps
        self.totals = [vectors, vectors, vectors, np.zeros_like(self.weights[3])]
        self.latest = np.empty(len(model.after), dtype=np.int32)
        self.seen = np.zeros(len(model.tree.unit), dtype=np.int64)

    def learn(self, last: np.ndarray, earlier: np.ndarray, leaf: np.ndarray) -> None:
        """One pass over the leaves of some texts; noise is drawn by the units' shares."""
        model, unit = self.model, self.model.tree.unit
        self.seen += np.bincount(leaf, minlength=len(unit))
        for k in range(0, len(leaf), BATCH):
            h1, h2, w = last[k:k + BATCH], earlier[k:k + BATCH], leaf[k:k + BATCH]
            u = unit[w]
            noise = np.minimum(np.searchsorted(self.cumulative, self.rng.random(NOISE) * self.cumulative[-1]),
                               UNITS - 1)
            context = model.contexts(h1, h2)
            true, drawn = model.after.take(u, axis=0), model.after[noise]
            real = np.einsum("ij,ij->i", context, true) + model.bias[u] - self.log_noise[u]
            false = context @ drawn.T
            false += model.bias[noise] - self.log_noise[noise]
            real = _logistic(real) - 1
            real /= len(u)
            false = _logistic(false)
            false /= len(u)
            turn = real[:, None] * true + false @ drawn

            whose, choice, right = model.tree.paths(w)
            choice += UNITS
            vectors, led = model.after.take(choice, axis=0), context.take(whose, axis=0)
            odds = np.einsum("ij,ij->i", led, vectors) + model.bias[choice]
            wrong = _logistic(odds) - right.astype(np.float32)
            wrong /= len(u)
            if len(whose):
                first = np.flatnonzero(np.append(True, whose[1:] != whose[:-1]))
                turn[whose[first]] += np.add.reduceat(wrong[:, None] * vectors, first, axis=0)

            self._turn_contexts(0, h1, turn)
            self._turn_contexts(1, h2, turn)
            at = np.concatenate([u, noise, choice])
            self._move(2, *self._sums(2, at, np.concatenate(
                [real[:, None] * context, false.T @ context, wrong[:, None] * led])))
            self._move(3, *self._sums(3, at, np.concatenate([real, false.sum(axis=0), wrong])[:, None]))

    def _turn_contexts(self, k: int, leaf: np.ndarray, rows: np.ndarray) -> None:
        """Move the context vectors of the leaves and, by the sums over their leaves, of their units."""
        own, sums = self._sums(k, UNITS + leaf, rows)
        units, totals = self._sums(k, self.model.tree.unit[own - UNITS], sums)
        self._move(k, np.concatenate([own, units]), np.concatenate([sums, totals]))

    def _sums(self, k: int, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each number in ``at`` once, and the sum of its rows."""
        total, width = self.totals[k], rows.shape[1]
        if width % 2 == 0:  # pairs of values are added as one complex number, in half the steps
            total, rows, width = total.view(np.complex64), rows.view(np.complex64), width // 2
        np.add.at(total.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(), rows.ravel())
        turn = np.arange(len(at), dtype=np.int32)
        self.latest[at] = turn
        at = at[self.latest.take(at) == turn]
        sums = self.totals[k].take(at, axis=0)
        self.totals[k][at] = 0
        return at, sums

    def _move(self, k: int, at: np.ndarray, gradient: np.ndarray) -> None:
        """Move the weights numbered ``at``, each of them once, against their gradients."""
        square = self.squares[k].take(at, axis=0)
        square += gradient * gradient
        self.squares[k][at] = square
        gradient *= RATE
        gradient /= np.sqrt(square, out=square)
        self.weights[k][at] -= gradient

    def learnt(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all rows that texts have changed, and their weights times their uses, then the uses."""
        model, tree = self.model, self.model.tree
        total = np.full(UNITS, self.seen.sum())
        choices = np.bincount(tree.choices, np.repeat(self.seen, np.diff(tree.starts)), len(tree.unit))
        words, choices = np.append(total, self.seen), np.append(total, choices)
        at = np.flatnonzero((words > 0) | (choices > 0))
        words, choices = words[at, None], choices[at, None]
        return at, np.concatenate([model.before[at] * words, model.earlier[at] * words, model.after[at] * choices,
                                   model.bias[at, None] * choices, words, choices], axis=1)


def _contexts(leaves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf before each and the one before that; texts begin after two ends."""
    last, earlier = np.zeros_like(leaves), np.zeros_like(leaves)
    last[1:], earlier[2:] = leaves[:-1], leaves[:-2]
    last[starts[:-1]] = 0
    earlier[starts[:-1]] = 0
    second = starts[:-1] + 1
    earlier[second[second < starts[1:]]] = 0
    return last, earlier


def _tokens(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    split = [[*text.lower().split(), END] for text in texts]  # bytes: A-Z and ASCII white space only
    return split, offsets([len(words) for words in split])


def count_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """Table of ``word`` (binary) and ``count`` over all texts, with one end a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(counts.keys(), pa.binary()),
                                   "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for texts in slices(batch.column(0)):
                for words in _tokens(texts)[0]:
                    counts.update(words)
                if len(counts) > _COUNTER_WORDS:
                    yield flush()
        yield flush()

    parts = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word binary, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("count"))


class Scorer:
    """What tasks need for scoring: common words, their places in the tree and the model."""

    def __init__(self, common: dict[bytes, int], unit_of: dict[bytes, int], weights: np.ndarray):
        """``weights`` has the counts plus one of each unit's words, an unknown one per class included."""
        self.shares = weights / weights.sum()
        own = sorted((w for w, n in common.items() if n >= OWN_COUNT and w != END and w not in unit_of),
                     key=lambda w: (class_of(w), w[::-1]))  # like endings stand together
        units = np.array([class_of(w) for w in own], dtype=np.int64)
        sizes = np.array([common[w] + 1 for w in own], dtype=np.float64)
        # The first leaf of a unit stands for all its words without a leaf of their own.
        rest = weights - np.bincount(units, sizes, UNITS)
        units, sizes = np.append(np.arange(UNITS), units), np.append(rest, sizes)
        order = np.argsort(units, kind="stable")
        self.tree, self.sizes = Tree.halved(units[order], sizes[order]), sizes[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.first = place[:UNITS]
        leaf_of = dict(zip(own, place[UNITS:].tolist()))
        self.number = {word: k for k, word in enumerate(common)}
        self.leaves = np.array([leaf_of[w] if w in leaf_of else self.first[unit_of.get(w) or self._unit(w)]
                                for w in common], dtype=np.int64)
        self.logs = np.log10(np.array(list(common.values()), dtype=np.float64) + 1)
        self.model: Model | None = None

    @staticmethod
    def _unit(word: bytes) -> int:
        return 0 if word == END else class_of(word)

    def leaves_of(self, texts: list[bytes]) -> tuple:
        """Leaves of all tokens, their numbers among common words (or -1), rare words and text starts."""
        split, starts = _tokens(texts)
        flat = list(chain.from_iterable(split))
        number = np.fromiter(map(self.number.get, flat, repeat(-1)), np.int64, len(flat))
        rare_at = np.flatnonzero(number < 0)
        rare = [flat[k] for k in rare_at.tolist()]
        leaves = self.leaves[number] if len(self.leaves) else np.zeros(len(number), dtype=np.int64)
        leaves[rare_at] = self.first[np.array([self._unit(w) for w in rare], dtype=np.int64)]
        return leaves, number, rare_at, rare, starts

    def parts(self, texts: list[bytes]) -> pa.StructArray:
        """Each text's sums over common words, and the hashes of its other words."""
        leaves, number, rare_at, rare, starts = self.leaves_of(texts)
        last, earlier = _contexts(leaves, starts)
        model = self.model.log_probabilities(last, earlier, leaves) / np.log(10)
        logs = np.zeros(len(leaves))
        common = number >= 0
        logs[common] = self.logs[number[common]]
        # A word's share of its leaf: its count plus one, over that of all words of the leaf.
        model -= np.log10(self.sizes[leaves])
        hashes = np.fromiter((xxh64_intdigest(w, _HASH_SEED) for w in rare), np.uint64, len(rare)).view(np.int64)
        cuts = np.searchsorted(rare_at, starts)
        return pa.StructArray.from_arrays([
            pa.array(np.diff(starts)), pa.array(np.add.reduceat(common, starts[:-1], dtype=np.int64)),
            pa.array(np.add.reduceat(logs, starts[:-1])), pa.array(np.add.reduceat(model, starts[:-1])),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes))], fields=list(_PARTS))


def _train(docs: DataFrame, text_col: str, scorer: Scorer, n_tokens: int) -> Model:
    """The average of what every task learns from its texts, each row weighted by its uses there.

    The number of tasks follows that of the tokens, so tasks stay level as the corpus grows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    columns = [f"w{k}" for k in range(3 * DIMENSIONS + 1)]
    uses = ["words"] * 2 * DIMENSIONS + ["choices"] * (DIMENSIONS + 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        learner = Learner(Model.start(own.shares, tree=own.tree), own.shares)
        for batch in batches:
            for texts in slices(batch.column(0)):
                leaves, *_, starts = own.leaves_of(texts)
                learner.learn(*_contexts(leaves, starts), leaves)
        at, rows = learner.learnt() if learner.seen.any() else (np.zeros(0, np.int64), None)
        for k in range(0, len(at), _ROWS):
            part = rows[k:k + _ROWS].astype(np.float32)
            yield pa.record_batch([at[k:k + _ROWS], *(np.ascontiguousarray(c) for c in part.T)],
                                  names=["place", *columns, "words", "choices"])

    names = [*columns, "words", "choices"]
    schema = ", ".join(["place bigint", *(f"{c} float" for c in names)])
    texts = docs.select(F.col(f"`{text_col}`")).coalesce(1 + n_tokens // TASK_TOKENS)
    sums = (texts.mapInArrow(work, schema).groupBy("place").agg(*[F.sum(c).alias(c) for c in names]))
    means = sums.select("place", *[F.try_divide(c, use).cast("float").alias(c)
                                   for c, use in zip(columns, uses)]).toArrow()
    model, at = Model.start(scorer.shares, tree=scorer.tree), means["place"].to_numpy()
    for k, column in enumerate(columns):
        weight = [model.before, model.earlier, model.after, model.bias[:, None]][k // DIMENSIONS][:, k % DIMENSIONS]
        mean = means[column].to_numpy()  # not a number: never used
        weight[at] = np.where(np.isnan(mean), weight[at], mean)
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Unigram and model log10 probabilities of every whole text.

    ``training`` is a condition on the id; rows where it holds are learnt from (null: held
    out).  Tokens are words (A-Z lower-cased, cut at ASCII white space) and one end a
    text; a null or empty text is the end alone.  ``base_score`` is the add-one unigram
    score.  ``n_known`` counts tokens that occur in training.  Repeated rows stay.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       (~F.coalesce(training, F.lit(False))).alias("held_out"))
    taught = rows.where("not held_out")
    ending = F.crc32(F.substring("word", -2, 2)) % CLASSES + 1 + WORD_UNITS
    counts = materialize(count_tokens(taught, "text").select(
        "word", "count", F.xxhash64("word").alias("hash"), ending.alias("unit")), "token-counts")
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    total = total or 0

    common_rows = counts.where(F.col("count") >= min(OWN_COUNT, COMMON_SHARE * total))
    common = dict(zip(*(column.to_pylist() for column in common_rows.select("word", "count").toArrow().columns)))
    frequent = sorted((w for w in common if w != END), key=lambda w: (-common[w], w))[:WORD_UNITS]
    unit_of = {word: 1 + k for k, word in enumerate(frequent)}
    # Each class also holds one unknown word, as if its count were zero.
    weights = np.ones(UNITS)
    for unit, size in counts.where("length(word) > 0").groupBy("unit").agg(
            F.sum(F.col("count") + 1)).collect():
        weights[unit] += size
    for word, unit in unit_of.items():
        weights[class_of(word)] -= common[word] + 1
        weights[unit] = common[word] + 1
    weights[0] = common.get(END, 0) + 1

    scorer = Scorer(common, unit_of, weights)
    scorer.model = _train(taught, "text", scorer, total)
    shared = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,log_counts:double,log_model:double,rare:array<bigint>>")
    def parts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            done = [shared.value.parts(texts) for texts in slices(column)]
            yield pa.concat_arrays(done) if done else pa.array([], _PARTS)

    scored = materialize(rows.select(
        "id", "held_out", F.monotonically_increasing_id().alias("row"),
        parts.asNondeterministic()("text").alias("p")).select("id", "held_out", "row", "p.*"), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("hash"))
    found = (rare.join(counts.select("hash", "count"), "hash").groupBy("row")
             .agg(F.sum(F.log10(F.col("count") + 1)).alias("more"), F.count("*").alias("known")))
    logs = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        (F.col("log_model") + logs).alias("score"))
