"""The columns that the table jobs derive from their operators, on made-up tables."""

from hashlib import sha256
from zlib import crc32

import pytest

from formline.llm import jobs, toxicity

# Made up for the test.
TEXTS = {1: "the river runs under the old stone bridge at night", 2: "", 3: None, 4: "été market stall",
         5: "stone bridge and market stall", None: "a row without an id"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "a" if i == 1 else "b") for i, t in TEXTS.items()], "doc_id bigint, text string, source string"),
        "labels": ([(i, int(i == 1)) for i in TEXTS if i], "doc_id bigint, toxic int"),
        "benchmark": ([("q2", "Stone bridge"), ("q10", "market STALL"), ("q3", "absent")], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_benchmark_overlap(spark, folder):
    items = {1: ["q2"], 4: ["q10"], 5: ["q10", "q2"]}
    rows = jobs.benchmark_overlap(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = items.get(row.doc_id, [])
        assert (row.n_items, row.n_hit, row.contaminated) == (len(found), 2 * len(found), bool(found))
        assert row.items_sha256 == sha256(",".join(found).encode()).hexdigest()


def test_mixture_shards(spark, folder):
    rows = jobs.mixture_shards(spark, folder).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.shard < jobs.SHARDS and r.slot == 0 for r in rows)
    for row in rows:
        data = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, crc32(data), "rows", None)


def test_toxicity_scores(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.held_out == (row.doc_id is not None and crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= toxicity.DECISION)
