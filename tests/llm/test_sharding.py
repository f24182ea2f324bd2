from collections import Counter, defaultdict

import pytest

from formline.llm import sharding


def check_shards(rows, shards, total):
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    sizes = [len(slots[k]) for k in range(shards)]
    assert sum(sizes) == len(rows) == total and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(mixture[k][source] - n / shards) < 2.01 for k in range(shards))


@pytest.mark.parametrize("count", [0, 1, 23, 24, 1000])
def test_equal_sizes_and_mixtures(spark, count):
    """Made-up rows of which a third share one source, with repeated rows and a null source."""
    rows = [(k // 2, None if k % 7 == 0 else "hot" if k % 3 == 0 else f"s{k % 5}") for k in range(count)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string")
    placed = sharding.interleaved_shards(table, "source", ["doc_id"], 24)
    assert placed.columns == ["doc_id", "source", "shard", "slot"]
    found = placed.collect()
    check_shards(found, 24, count)
    assert Counter((r.doc_id, r.source) for r in found) == Counter(rows)


def test_same_seed_same_shards(spark):
    table = spark.range(500).selectExpr("id", "cast(id % 3 as string) as source")
    place = lambda df, seed: sorted(map(tuple, sharding.interleaved_shards(df, "source", ["id"], 7, seed).collect()))
    assert place(table, 1) == place(table.repartition(5), 1) != place(table, 2)
