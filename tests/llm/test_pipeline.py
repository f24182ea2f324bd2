import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS, WORDS


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up documents, labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    clean = [(100 + k, " ".join(WORDS[(k * j + j * j // 3) % 8] + str(j % (5 + k)) for j in range(80)), None, k)
             for k in range(6)]
    passage = " ".join(f"question{k} answer{k}" for k in range(10))
    leak = (200, f"before it {clean[0][1][:120]} {passage} and after it", None, 1)
    spark.createDataFrame([*ODD_ROWS, *clean, (300, clean[1][1], None, 1), leak],
                          "doc_id bigint, text string, lang string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100, 0), (101, None)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in out.collect()}
        docs = spark.createDataFrame(out.collect(), docs.schema)
    assert set(range(100, 106)) <= set(seen["benchmark_passages"])
    assert 300 in seen["toxicity"] and 300 not in seen["near_duplicates"]
    assert "question5" in seen["repeated_strings"][200]
    assert "question" not in seen["benchmark_passages"][200] and "and after it" in seen["benchmark_passages"][200]
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert ids.count() == docs.count()


def test_empty_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_run_applies_all_stages(spark, tables):
    assert {"doc_id", "n_tokens"} <= set(corpus_pipeline.run(spark, tables).columns)


def test_passages_of_fifty_words_do_not_repeat(spark):
    """Made-up texts that share one passage of 50 words."""
    passage = " ".join(f"word{k}" for k in range(50))
    texts = [(k, " ".join(f"text{k}no{j}" for j in range(40)) + f" {k}<{passage}>{k}") for k in range(3)]
    docs = spark.createDataFrame(texts + [(9, passage[:200])], "doc_id bigint, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left[9] == passage[:200]
    for doc_id, text in texts:
        assert left[doc_id] == text.replace(f"<{passage}>", "")
