from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from formline.llm import toxicity

def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.train(docs, labels, ~held_out())
    held = docs.join(labels.where(held_out() & F.col("toxic").isNotNull()), "doc_id")
    rows = toxicity.score_toxicity(held, model).select("toxicity", "toxic").collect()
    flagged = np.array([r.toxicity >= toxicity.DECISION for r in rows])
    toxic = np.array([r.toxic == 1 for r in rows])
    assert (flagged & toxic).sum() > 0.8 * toxic.sum()
    assert (flagged & toxic).sum() > 0.8 * flagged.sum()


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, None), (4, 1), (4, 1), (6, 0), (None, 1), (99, 1)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train(odd_docs, labels)
    scored = toxicity.score_toxicity(odd_docs, model, into="size")  # replaces a column of that name
    rows = scored.collect()
    assert scored.columns == odd_docs.columns and len(rows) == odd_docs.count()
    assert all(0 <= r["size"] <= 1 for r in rows)
    assert len({r["size"] for r in rows if r.doc_id in (1, 2, 3)}) == 1  # no words
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    untaught = toxicity.train(odd_docs, labels.limit(0))
    assert all(r.toxicity < toxicity.DECISION for r in toxicity.score_toxicity(odd_docs, untaught).collect())


def test_texts_do_not_influence_each_other():
    texts = [b"alpha beta gamma", b"", b"delta", b"beta beta"] * 30
    hashes = [toxicity.hashed_words([t])[0] for t in texts]
    model = toxicity.fit(hashes, np.array([1, 0, 0, 0] * 30, np.float32))
    together = model.scores(*toxicity.hashed_words(texts[:4]))
    alone = np.concatenate([model.scores(*toxicity.hashed_words([t])) for t in texts[:4]])
    assert np.allclose(together, alone)
    assert crc32(b"alpha") in hashes[0]
