from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from formline.llm import simhash
from formline.llm.components import connected_components
from tests.llm.conftest import ODD_ROWS


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[top(i)] = top(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        ids = [x for x in (doc_id, least.get(top(k))) if x is not None]
        least[top(k)] = min(ids) if ids else None
    return Counter((doc_id, f"{p:016x}", least[top(k)]) for k, ((doc_id, _), p) in enumerate(zip(rows, prints)))


def test_groups_equal_all_pairs(some_docs):
    table, rows = some_docs
    assert Counter(map(tuple, simhash.near_duplicates(table).collect())) == plain_groups(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [r[:2] for r in ODD_ROWS]
    assert Counter(map(tuple, simhash.near_duplicates(odd_docs).collect())) == plain_groups(rows)
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 4, 5, 6, 7, 9]


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    # Made up for the test: missing and shared ids, and two rows with the same text.
    rows = [(None, "rivers run to the sea"), (None, "a market in winter"), (None, "silver trains at night"),
            (1, "letters from the garden"), (1, "stones under the bridge"), (2, "a market in winter"), (3, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if r != (None, "a market in winter"))


def test_chained_filter_finds_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for n in (0, 1, 2, 3, 4) * 4]
    prints = np.unique(np.concatenate([base ^ f for f in flips]))
    want = {(a, b) for a in prints.tolist() for b in prints.tolist() if a < b and (a ^ b).bit_count() <= 3}
    found = set()
    for turn in range(0, 64, 16):
        ring = np.sort((prints << np.uint64(turn)) | (prints >> np.uint64(64 - turn)) if turn else prints)
        back = ring if not turn else (ring >> np.uint64(turn)) | (ring << np.uint64(64 - turn))
        for one, two in simhash.close_pairs(ring):
            found |= {tuple(sorted(p)) for p in zip(back[one].tolist(), back[two].tolist())}
    assert found == want


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, 101), (101, 100), (102, 102), (None, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert roots == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}
