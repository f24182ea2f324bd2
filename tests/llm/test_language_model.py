from collections import Counter
from math import isclose, log10
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from formline.llm import language_model
from tests.llm.conftest import ODD_ROWS

def training():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2


def plain_scores(rows):
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    taught = lambda i: i is not None and crc32(str(i).encode()) % 7 != 2
    counts = Counter(w for i, text in rows if taught(i) for w in tokens(text))
    total, size = sum(counts.values()), len(counts) + 1
    for i, text in rows:
        own = tokens(text)
        yield (str(i), not taught(i), len(own), sum(w in counts for w in own), total,
               sum(log10((counts[w] + 1) / (total + size)) for w in own))


def check_base(docs, rows):
    scored = language_model.score_texts(docs, training()).collect()
    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored)
    want = sorted(plain_scores(rows))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(isclose(g[5], w[5], rel_tol=1e-9) for g, w in zip(got, want))
    assert all(r.score < 0 for r in scored)
    return scored


def test_counts_and_base_scores(some_docs, odd_docs, no_docs, monkeypatch):
    check_base(*some_docs)
    check_base(odd_docs, [r[:2] for r in ODD_ROWS])
    assert language_model.score_texts(no_docs, training()).count() == 0
    monkeypatch.setattr(language_model, "COMMON_SHARE", 1e-3)  # most words are looked up by a join
    check_base(*some_docs)


def test_model_beats_counts_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = language_model.score_texts(docs, training()).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] > held[1]


def test_probabilities_add_up_to_one():
    model = language_model.Model.start(np.full(language_model.UNITS, 1 / language_model.UNITS), seed=9)
    units = np.arange(language_model.UNITS)
    for last, earlier in ((0, 0), (5, 300)):
        logs = model.log_probabilities(np.full_like(units, last), np.full_like(units, earlier), units)
        assert isclose(np.exp(logs).sum(), 1, rel_tol=1e-5)


def test_frequent_words_with_one_ending_are_told_apart(spark):
    # Made up for the test: the two last words of a class each follow a word of their own.
    filler = " ".join(f"w{k}" for k in range(300))
    right, exchanged = "north solara south velara", "north velara south solara"
    rows = [(k, f"{filler} {filler} {right}") for k in range(200)] + [(1000, right), (1001, exchanged)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert scores[1000] > scores[1001] + 0.1


def test_probabilities_of_all_leaves_add_up_to_one():
    rng = np.random.default_rng(2)
    units = np.sort(np.append(np.arange(language_model.UNITS), rng.integers(1 + language_model.WORD_UNITS, language_model.UNITS, 3000)))
    tree = language_model.Tree.halved(units, rng.integers(1, 1000, len(units)))
    model = language_model.Model.start(np.full(language_model.UNITS, 1 / language_model.UNITS), tree=tree)
    for weight in (model.before, model.earlier, model.after):
        weight += rng.normal(0, 0.5, weight.shape)
    leaves = np.arange(len(units))
    for last, earlier in ((0, 0), (5, 3000)):
        logs = model.log_probabilities(np.full_like(leaves, last), np.full_like(leaves, earlier), leaves)
        assert isclose(np.exp(logs).sum(), 1, rel_tol=1e-5)
