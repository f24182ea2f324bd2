"""Properties over generated inputs: codes, positions and lagged means."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formline.operators.encoding import attach_code, code_dictionary
from formline.operators.ordering import with_positions
from formline.operators.rolling import rolling_means

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
names = st.one_of(st.none(), st.sampled_from(["Oak", "oak", "Ørn", "Éa", "Zed", "Oak ", "a", "Å"]))


@SETTINGS
@given(st.lists(st.tuples(names, names), min_size=1, max_size=40))
def test_codes_are_dense_sorted_and_agree(spark, pairs):
    rows = [(i, o, c) for i, (o, c) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, opponent string, club string")
    dictionary = {r.value: r.code for r in code_dictionary(df, "opponent").collect()}
    values = sorted({o for _, o, _ in rows if o is not None}, key=lambda s: s.encode("utf-8"))
    assert dictionary == {v: i for i, v in enumerate(values)}
    coded = attach_code(attach_code(df, code_dictionary(df, "opponent"), "opponent", "opp", missing=-1),
                        code_dictionary(df, "opponent"), "club", "clb").collect()
    for r in coded:
        assert r.opp == (-1 if r.opponent is None else dictionary[r.opponent])
        assert r.clb == dictionary.get(r.club)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), max_size=60),
       st.integers(1, 7))
def test_positions_are_a_permutation_in_order(spark, items, parts):
    rows = [(i, d, k) for i, (d, k) in enumerate(items)]
    df = spark.createDataFrame(rows, "id long, d long, k long").repartition(parts)
    out, total = with_positions(df, [F.col("d").asc_nulls_last(), F.col("id").asc()], "pos")
    got = {r.id: r.pos for r in out.collect()}
    assert total == len(rows) and sorted(got.values()) == list(range(len(rows)))
    ranked = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(ranked)}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5)), min_size=2, max_size=30),
       st.integers(1, 4), st.integers(0, 29))
def test_lagged_mean_ignores_current_and_later_rows(spark, values, n, cut):
    cut = min(cut, len(values) - 1)
    changed = values[:cut] + [7.0 if v is None else None for v in values[cut:]]
    out = []
    for vals in (values, changed):
        df = spark.createDataFrame([("c", i, v) for i, v in enumerate(vals)], "club string, t long, v double")
        rows = rolling_means(df, "club", [F.col("t").asc()], ["v"], n, rolled_suffix=None,
                             block_rows=n + 2).collect()
        out.append({r.t: r.v_lagged for r in rows})
    assert out[0][cut] == out[1][cut]
