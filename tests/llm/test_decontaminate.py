import re

from formline.llm import decontaminate
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        width = min(size, len(theirs))
        windows = {tuple(theirs[k:k + width]) for k in range(len(theirs) - width + 1)} if theirs else set()
        for k in range(len(own) - width + 1) if windows else ():
            if tuple(own[k:k + width]) in windows:
                hit |= set(range(k, k + width))
                found |= {str(item_id)} - {"None"}
    return len(own), len(hit), sorted(found)


def found(docs, benchmark, **options):
    rows = decontaminate.find_contamination(docs, benchmark, **options).collect()
    return sorted((str(r.doc_id), r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in rows)


def test_equals_comparing_every_window(spark, data_root, some_docs):
    table, rows = some_docs
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    want = sorted((str(i), *plain_hits(text, items)) for i, text in rows)
    assert found(table, benchmark) == want
    assert any(n for _, _, n, _ in want)


def test_odd_rows_and_items(monkeypatch, spark, odd_docs, no_docs):
    items = [("q1", "SAME text, in two"), ("q1", "SAME text, in two"), ("q2", "rows of the table"), ("q3", None),
             ("q4", ""), (None, "without an"), ("q5", "été é ß"), ("q6", " ".join(ODD_ROWS[5][1].split()[100:120]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted((str(r[0]), *plain_hits(r[1], items)) for r in ODD_ROWS)
    assert found(odd_docs, benchmark) == want
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20)  # several passes give the same
    assert found(odd_docs, benchmark) == want
    assert found(no_docs, benchmark) == []
    assert {r[2] for r in found(odd_docs, benchmark.limit(0))} == {0}


def test_removal_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "Start.  Alpha beta, gamma! End", 5), (2, None, 6)], "doc_id int, text string, hits int")
    benchmark = spark.createDataFrame([("a", "alpha beta"), ("b", "beta gamma")], "item_id string, text string")
    cut = decontaminate.remove_hits(decontaminate.find_contamination(docs, benchmark))
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["Start.  ! End", None]
