import hashlib
import random
from collections import Counter

from formline.llm import suffix_dedup
from tests.llm.conftest import ODD_ROWS


def plain_removal(rows, length=400):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(t) - len(left), spans, hashlib.sha256(left).hexdigest()))
    return Counter(out)


def removed(docs, **settings):
    got = suffix_dedup.remove_repeats(docs, **settings).select("doc_id", "repeats.n_removed", "repeats.n_spans",
                                                   "repeats.kept_sha256")
    return Counter(map(tuple, got.collect()))


def test_equals_counting_every_string(some_docs):
    table, rows = some_docs
    assert removed(table) == plain_removal(rows)


def test_planted_repeats(spark):
    """Made-up texts that share passages just below, at and above the length, and runs of one character."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [letters(n) for n in (200, 380, 399, 400, 401, 450, 900, 3000)]
    rows = [(k, letters(rng.randrange(300)) + "".join(
        rng.choice(shared)[rng.randrange(40):] + letters(rng.randrange(30)) for _ in range(rng.randrange(5))))
        for k in range(120)]
    rows += [(200, "x" * 400), (201, "x" * 401 + "y"), (202, "x" * 1500), (203, "y" + "x" * 399), (204, "ab" * 500),
             (205, letters(150) + "ab" * 300), (206, rows[7][1]), (206, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = plain_removal(rows)
    assert removed(docs) == want
    assert removed(docs, length=200) == plain_removal(rows, 200)
    # Many small buckets, so that repeats lie across their boundaries.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        assert removed(docs) == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_odd_rows(odd_docs, no_docs):
    rows = [r[:2] for r in ODD_ROWS]
    want = {(r[0], (r[1] or "").encode()) for r in rows}
    got = suffix_dedup.remove_repeats(odd_docs, keep_text=True)
    assert got.columns == [*odd_docs.columns, "repeats"]
    for row in got.collect():
        if row.doc_id == 6:  # the same long text twice
            assert (row.repeats.n_spans, row.repeats.kept) == (1, "")
        else:
            assert (row.doc_id, row.repeats.kept.encode()) in want and row.repeats.n_removed == 0
    assert suffix_dedup.remove_repeats(no_docs).count() == 0
