import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.llm import jobs, language_mixture
from formline.llm.language_mixture import LanguageModel, language_shares
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def model(spark, sf_0_01):
    docs = spark.read.parquet(f"{sf_0_01}/documents.parquet")
    return language_mixture.train(docs, F.col("doc_id") % 2 == 0)


def test_held_out_documents(spark, sf_0_01):
    found = jobs.document_languages(spark, sf_0_01)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    docs = spark.read.parquet(f"{sf_0_01}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    tested = [r for r in rows if r.held_out]
    assert 150 < len(tested) < 350
    assert np.mean([r.lang_pred == r.lang for r in tested]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_texts_show_both_languages(spark, sf_0_01, model):
    rows = spark.read.parquet(f"{sf_0_01}/documents.parquet").where("doc_id % 2 = 1 and n_chars > 1500").collect()
    right, errors = [], []
    for one, two in zip(rows, rows[1:]):
        if one.lang != two.lang:
            a, b = one.text.encode().split()[:120], two.text.encode().split()[:60]
            share = dict(zip(model.languages, model.shares([b" ".join(a + b)])[0][0]))
            right.append({lang for lang, part in share.items() if part} == {one.lang, two.lang})
            errors.append(abs(share[one.lang] - 2 / 3))
    assert len(right) > 100 and np.mean(right) > 0.95 and np.mean(errors) < 0.05


def test_shares_equal_the_best_of_all_proportions():
    """Two languages: expectation maximisation against a fine grid of proportions."""
    rng = np.random.default_rng(5)
    sizes = np.array([400, 400, 300])
    likelihoods = -rng.uniform(0, 4, (sizes.sum(), 2))
    likelihoods[np.arange(len(likelihoods)), rng.integers(0, 2, len(likelihoods))] = 0
    likelihoods[:400, 0] = 0  # the first text is in one language
    likelihoods[:400, 1] = -2
    grid = np.linspace(0, 1, 1001)
    start = 0
    for size, shares in zip(sizes, language_shares(likelihoods, sizes)):
        words = np.exp(likelihoods[start:start + size])
        value = np.log(words @ np.stack([grid, 1 - grid])).sum(axis=0)
        assert shares[0] == pytest.approx(grid[value.argmax()], abs=0.01)
        start += size


def test_odd_rows(spark, odd_docs, no_docs, model):
    found = language_mixture.identify_languages(odd_docs, model, into="id2")
    assert found.columns == [*odd_docs.columns, "id2"]
    by_text = {r.text: r.id2 for r in found.collect()}
    for text in {r[1] for r in ODD_ROWS}:
        known = bool(text) and any(c.isalpha() for c in text)
        assert (by_text[text].lang in model.languages) == known
        assert (by_text[text].score > 0) == known
    assert language_mixture.identify_languages(no_docs, model).count() == 0
    # Made up for the test: symbols and digits alone, and letters of a script that nobody taught.
    rows = spark.createDataFrame([("12 + 3 ½ \U0001f600",), ("漢字",)], "text string")
    assert [r.language.lang == "und" for r in language_mixture.identify_languages(rows, model).collect()] == [True, False]


def test_nothing_learnt(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    model = language_mixture.train(docs, F.lit(True))
    assert isinstance(model, LanguageModel) and model.languages == []
    assert {r.language.lang for r in language_mixture.identify_languages(docs, model).collect()} == {"und"}
