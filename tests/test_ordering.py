"""Global positions and the chronological split."""

import datetime as dt
import random

from pyspark.sql import functions as F

from formline.operators.ordering import cut_by_date, split_point, with_positions


def test_positions_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, *range(20)]), "Hot" if i % 3 else f"c{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, d long, k string").repartition(9)
    out, total = with_positions(df, [F.col("d").asc_nulls_last(), F.col("id").asc()], "pos")
    assert total == 500
    got = {r["id"]: r["pos"] for r in out.collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(ranked)}


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    out, total = with_positions(df, [F.col("id").asc()], "pos")
    assert total == 0 and out.count() == 0


def test_split_point_uses_double_precision():
    assert [split_point(n, 0.9) for n in (1, 10, 19, 20)] == [0, 9, 17, 18]
    assert split_point(90, 0.7) == int(90 * 0.7)


def test_cut_by_date_equals_a_full_sort(spark):
    rnd = random.Random(8)
    days = [dt.date(2024, 5, day) for day in range(1, 8)]
    # Many rows a day, most of them undated, or all on one day; at times the cut is a day's first row.
    for choices in ([*days, None], [*days, *[None] * 20], [days[0]], [None]):
        rows = [(rnd.choice(choices), i * 7 % 211) for i in range(211)]
        ranked = sorted(rows, key=lambda r: (r[0] is None, r[0] or days[0], r[1]))
        df = spark.createDataFrame(rows, "d date, id long").repartition(3)
        first_of_a_day = next((k for k in range(1, 211) if ranked[k][0] != ranked[k - 1][0]), 0)
        for before in (0, 1, first_of_a_day, 100, 189, 210, 211):
            cut = cut_by_date(df, (before + 0.5) / 211 if before < 211 else 1.0, "d", "id")
            assert (cut.total, cut.before) == (211, before)
            got = sorted(r.id for r in df.where(cut.is_before("d", "id")).collect())
            assert got == sorted(r[1] for r in ranked[:before])
