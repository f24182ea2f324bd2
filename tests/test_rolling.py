"""Rolling form: golden cases and a brute-force comparison on dirty rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from formline.operators.rolling import backfilled_values, rolling_means

GOLDEN = {  # club: (values, lagged means with n = 2, after back-fill)
    "R1": ([1, 3, 5, 7], [None, 1, 2, 4], [1, 1, 2, 4]),
    "R2": ([2, None, 4, 6], [None, 2, 2, 4], [2, 2, 2, 4]),
    "R3": ([None, None, 5, 7], [None, None, None, 5], [5, 5, 5, 5]),
    "R4": ([1, None, None, 9, 3], [None, 1, 1, None, 9], [1, 1, 1, 9, 9]),
    "R5": ([1, None, None, 9], [None, 1, 1, None], [1, 1, 1, None]),
    "R6": ([4], [None], [None]),
    "R7": ([2, float("nan"), 4, 6], [None, 2, 2, 4], [2, 2, 2, 4]),
}


def _golden_frame(spark):
    rows = []
    for club, (values, _, _) in GOLDEN.items():
        for i, v in enumerate(values):
            rows.append((club, i, None if v is None else float(v)))
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "club string, t long, v double").repartition(5)


@pytest.mark.parametrize("block_rows", [3, 4, 1000])
def test_golden_rolling_cases(spark, block_rows):
    out = rolling_means(_golden_frame(spark), "club", [F.col("t").asc()], ["v"], 2,
                        block_rows=block_rows).collect()
    got = {}
    for r in out:
        got.setdefault(r["club"], {})[r["t"]] = (r["v_lagged"], r["v_rolling"])
    for club, (values, lagged, rolled) in GOLDEN.items():
        assert [got[club][i][0] for i in range(len(values))] == lagged, club
        assert [got[club][i][1] for i in range(len(values))] == rolled, club


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force(rows, n):
    """Per club in (date nulls last, id) order: lagged mean, then back-fill."""
    by_club = {}
    for r in rows:
        by_club.setdefault(r[0], []).append(r)
    out = {}
    for club, items in by_club.items():
        items.sort(key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        lagged = []
        for i in range(len(items)):
            window = [x[3] for x in items[max(0, i - n):i] if not _missing(x[3])]
            lagged.append(sum(window) / len(window) if window else None)
        rolled = list(lagged)
        nxt = None
        for i in range(len(items) - 1, -1, -1):
            if rolled[i] is None:
                rolled[i] = nxt
            else:
                nxt = rolled[i]
        for item, lg, rl in zip(items, lagged, rolled):
            out[item[2]] = (lg, rl)
    return out


def _dirty_rows(seed, count=400):
    rnd = random.Random(seed)
    clubs = ["Hot FC"] * 6 + ["Ørn", "Éa", "Zed", "b"]  # one club holds most rows
    rows = []
    for i in range(count):
        date = None if rnd.random() < 0.05 else rnd.randint(0, 60)
        v = rnd.choice([None, float("nan"), 0.0, 1.5, 2.0, 3.25, 10.0])
        rows.append((rnd.choice(clubs), date, i, v))
    rows += [(r[0], r[1], 10_000 + r[2], r[3]) for r in rows[:25]]  # repeated rows
    return rows


@pytest.mark.parametrize("seed,n,block_rows", [(1, 8, 9), (2, 8, 50), (3, 2, 3), (4, 10, 1 << 20)])
def test_matches_brute_force(spark, seed, n, block_rows):
    rows = _dirty_rows(seed)
    df = spark.createDataFrame(rows, "club string, d long, id long, v double").repartition(7)
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    out = rolling_means(df, "club", order, ["v"], n, block_rows=block_rows).collect()
    expected = brute_force(rows, n)
    assert len(out) == len(rows)
    for r in out:
        lg, rl = expected[r["id"]]
        assert r["v_lagged"] == pytest.approx(lg, abs=1e-12) if lg is not None else r["v_lagged"] is None
        assert r["v_rolling"] == pytest.approx(rl, abs=1e-12) if rl is not None else r["v_rolling"] is None


def test_positions_follow_entity_order(spark):
    rows = _dirty_rows(5, 200)
    df = spark.createDataFrame(rows, "club string, d long, id long, v double")
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    out = rolling_means(df, "club", order, ["v"], 3, pos_col="pos", block_rows=7).collect()
    ranked = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1] is None, r[1] or 0, r[2]))
    expected = {r[2]: i for i, r in enumerate(ranked)}
    assert {r["id"]: r["pos"] for r in out} == expected


def test_backfilled_values(spark):
    rows = [("a", 1, 1, None), ("a", 2, 2, 5.0), ("a", 3, 3, float("nan")), ("a", 4, 4, None),
            ("a", 5, 5, 7.0), ("a", 6, 6, None), ("b", 1, 7, None)]
    df = spark.createDataFrame(rows, "club string, d long, id long, v double")
    for block in (2, 3, 100):
        out = backfilled_values(df, "club", [F.col("d").asc(), F.col("id").asc()], ["v"],
                                block_rows=block).collect()
        got = {r["id"]: r["v_filled"] for r in out}
        assert got == {1: 5.0, 2: 5.0, 3: 7.0, 4: 7.0, 5: 7.0, 6: None, 7: None}
