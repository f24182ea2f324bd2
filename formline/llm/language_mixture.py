"""The languages of a text and their proportions, also where a text mixes several.

Every word of a text is taken to come from one of the learnt languages, with a likelihood
given by its letter trigrams.  Expectation maximisation estimates the proportion of each
language.  A text starts with its likeliest single language; another one joins the set
only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.texts import offsets, slices

UNKNOWN = "und"
# Expected number of labelled texts of a language that training reads, of all there are.
MAX_TRAINING_TEXTS = 4_000
BUCKETS = 1 << 16
SMOOTHING = 0.1
# No word speaks for one language against another by more than this log likelihood.
MOST_EVIDENCE = 8.0
# Log likelihood that one more language must gain, times the logarithm of the words.
PENALTY = 4.0
STEPS = 12

# Letters of ASCII in lower case, bytes of all other characters as they are, the rest blank.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.struct([
    ("lang", pa.string()), ("share", pa.float64())])))])


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the trigram around every letter, where each word starts among them, and words a text."""
    flat = np.frombuffer(b" " + b" ".join(texts).translate(_LETTERS) + b" ", np.uint8)
    letter = flat != 32
    at = np.flatnonzero(letter)
    codes = flat.astype(np.uint32)
    buckets = (codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA77)
               ^ codes[at + 1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    words = np.flatnonzero(~letter[at - 1])
    ends = offsets([len(text) + 1 for text in texts])
    return buckets, words, np.diff(np.searchsorted(at[words], ends + 1))


@dataclass
class LanguageModel:
    """Log probability of every trigram bucket in each language."""

    languages: list[str]
    table: np.ndarray  # one row a language

    def word_likelihoods(self, buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log likelihood of each word in each language, relative to its likeliest."""
        found = np.stack([np.add.reduceat(row[buckets], words) for row in self.table], axis=1)
        return np.maximum(found - found.max(axis=1, keepdims=True), -MOST_EVIDENCE)

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The proportion of each language in each text, and how many words it has."""
        buckets, words, sizes = trigrams(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full) and self.languages:
            shares[full] = language_shares(self.word_likelihoods(buckets, words), sizes[full])
        return shares, sizes


def language_shares(likelihoods: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Proportions of the languages chosen for each text.

    ``likelihoods``: log likelihood of each word in each language; ``sizes``: words of each
    text, one at least.
    """
    single = np.add.reduceat(likelihoods, offsets(sizes)[:-1], axis=0)
    value = single.max(axis=1)
    shares = np.zeros(single.shape)
    shares[np.arange(len(sizes)), single.argmax(axis=1)] = 1.0
    words = np.exp(likelihoods)
    texts = np.arange(len(sizes))  # those whose set may still grow
    while True:
        # Even a set that explains every word best raises the likelihood to 0 only.
        hopeful = -value[texts] > PENALTY * np.log1p(sizes[texts])
        words, texts = words[np.repeat(hopeful, sizes[texts])], texts[hopeful]
        if not len(texts):
            return shares
        starts, owner = offsets(sizes[texts])[:-1], np.repeat(np.arange(len(texts)), sizes[texts])
        trial = shares[texts]
        # The language whose first small share would raise the likelihood most.
        mixed = (words * trial[owner]).sum(axis=1, keepdims=True)
        slope = np.where(trial > 0, 0.0, np.add.reduceat(words / mixed, starts, axis=0))
        pick, rows = slope.argmax(axis=1), np.arange(len(texts))
        chosen = 1 / (1 + (trial > 0).sum(axis=1))
        trial *= 1 - chosen[:, None]
        trial[rows, pick] = chosen
        for _ in range(STEPS):
            part = words * trial[owner]
            part /= part.sum(axis=1, keepdims=True)
            trial = np.add.reduceat(part, starts, axis=0) / sizes[texts, None]
        raised = np.add.reduceat(np.log((words * trial[owner]).sum(axis=1)), starts)
        better = (slope[rows, pick] > sizes[texts]) & (
            raised - value[texts] > PENALTY * np.log1p(sizes[texts]))
        shares[texts[better]], value[texts[better]] = trial[better], raised[better]
        words, texts = words[better[owner]], texts[better]


def train(docs: DataFrame, training: Column, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn trigram probabilities from rows where ``training`` holds and the language is known.

    Of each language about ``MAX_TRAINING_TEXTS`` whole texts are read, chosen at random.
    The driver gets one number for each bucket of each language.
    """
    rows = docs.where(training & F.col(f"`{lang_col}`").isNotNull()).select(
        F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    sizes = rows.groupBy("lang").agg((F.lit(float(MAX_TRAINING_TEXTS)) / F.count("*")).alias("part"))
    picked = rows.join(F.broadcast(sizes), "lang").where(F.rand(seed=11) < F.col("part")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = np.array(batch["lang"].to_pylist(), dtype=object), 0
            for texts in slices(batch["text"]):
                part = langs[done:done + len(texts)]
                done += len(texts)
                for lang in set(part):
                    buckets = trigrams([text for text, own in zip(texts, part) if own == lang])[0]
                    counts[lang] = counts.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
        for lang, found in counts.items():
            some = np.flatnonzero(found)
            yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "bucket": pa.array(some),
                                   "n": pa.array(found[some])})

    found = picked.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    langs = found["lang"].to_pylist()
    languages = sorted(set(langs))
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    place_of = {lang: k for k, lang in enumerate(languages)}
    table[[place_of[lang] for lang in langs], found["bucket"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       into: str = "language") -> DataFrame:
    """Add a struct column ``into``: ``lang``, its ``score``, and all ``languages`` with their ``share``.

    ``lang`` is the language with the largest share, the first in order of names where two
    are level.  ``score`` is that share of the words and one more, so it is lower for short
    texts.  Texts that are null or have no letter, and all texts if no language was learnt,
    are ``und`` with score 0.  Each row is judged by its text alone; other columns stay.
    """
    languages, shared = model.languages, docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for texts in slices(column):
                shares, sizes = shared.value.shares(texts)
                best = shares.argmax(axis=1) if languages else sizes
                for text, share, size, k in zip(texts, shares.tolist(), sizes.tolist(), best.tolist()):
                    if not languages or not any(map(str.isalpha, text.decode())):
                        rows.append({"lang": UNKNOWN, "score": 0.0, "languages": []})
                        continue
                    rows.append({"lang": languages[k], "score": share[k] * size / (size + 1), "languages": [
                        {"lang": lang, "share": part} for lang, part in zip(languages, share) if part > 0]})
            yield pa.array(rows, _RESULT)

    return docs.withColumn(into, identify.asNondeterministic()(F.col(f"`{text_col}`")))
