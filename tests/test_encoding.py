"""Canonical names, value encodings and shared codes."""

from formline.functions.codes import venue_code, win_label
from formline.functions.names import absolute_url, name_from_url, strip_marker
from formline.operators.encoding import attach_code, canonical_opponents, code_dictionary


def test_alias_replacement_is_exact_and_single(spark):
    log = spark.createDataFrame([(1, "Oak"), (2, "oak"), (3, "Oak B"), (4, None), (5, "Oak ")],
                                "id long, opponent string")
    aliases = spark.createDataFrame([("Oak", "Oak Town"), ("Oak Town", "Never")],
                                    "alias string, canonical string")
    got = {r["id"]: r["opponent"] for r in canonical_opponents(log, aliases).collect()}
    assert got == {1: "Oak Town", 2: "oak", 3: "Oak B", 4: None, 5: "Oak "}


def test_venue_and_win_codes(spark):
    df = spark.createDataFrame([("Home", "W"), ("Away", "D"), ("Neutral", "L"), (None, "X"),
                                ("home", None), ("Home", "W (4-3 p)")], "venue string, result string")
    out = df.select(venue_code("venue").alias("v"), win_label("result").alias("w")).collect()
    assert [(r["v"], r["w"]) for r in out] == [(0, 1), (1, 0), (None, 0), (None, None),
                                               (None, None), (0, None)]


def test_codes_are_dense_sorted_and_shared(spark):
    log = spark.createDataFrame([(1, "Oak", "Elm"), (2, "Elm", "Yew"), (3, "ash", "Oak"),
                                 (4, "Oak", "Elm"), (5, None, "Oak")],
                                "id long, opponent string, club string")
    dictionary = code_dictionary(log, "opponent")
    assert sorted((r["value"], r["code"]) for r in dictionary.collect()) == [
        ("Elm", 0), ("Oak", 1), ("ash", 2)]
    coded = attach_code(log, dictionary, "opponent", "opp_code", missing=-1)
    coded = attach_code(coded, dictionary, "club", "club_code")
    got = {r["id"]: (r["opp_code"], r["club_code"]) for r in coded.collect()}
    assert got == {1: (1, 0), 2: (0, None), 3: (2, 1), 4: (1, 0), 5: (-1, 1)}


def test_url_and_marker_functions(spark):
    df = spark.createDataFrame([("https://example.org/squads/1/Oak-Town-Stats", "/x/y", "vs Oak"),
                                ("https://e.org/a/Café-Stats-Stats", "http://a/b", "vs Revs United")],
                               "u string, h string, s string")
    out = df.select(name_from_url("u").alias("n"), absolute_url("h", "https://site").alias("a"),
                    strip_marker("s").alias("m")).collect()
    assert [tuple(r) for r in out] == [("Oak Town", "https://site/x/y", "Oak"),
                                       ("Café", "http://a/b", "ReUnited")]
