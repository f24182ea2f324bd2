"""Checks of the match log, and features with season profiles, over a small made-up site."""

import datetime as dt

import pytest
from formline.plans.crawl import Crawl
from formline.plans.endtoend import features_with_profiles
from tests.test_crawl import A, S0, S1, SITE, T0, captures, starts


def table(labels, *rows):
    head = "".join(f"<th>{x}</th>" for x in labels)
    body = "".join("<tr>" + "".join(f"<td>{x}</td>" for x in row) + "</tr>" for row in rows)
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def profile_page(prev):
    """A made-up season page that links one club and publishes two."""
    filler = table(["x"], ["y"])
    return (f'<a class="prev" href="{prev[len(SITE):]}">Prev</a>'
            f'<table class="stats_table"><tbody><tr><td><a href="{A[len(SITE):]}">a</a></td></tr></tbody></table>'
            + table(["Rk", "Squad"], [1, "Oak Town"], [2, "Fir"])
            + table(["Squad", "Poss", "Gls", "G+A", "PrgP", "Gls"],
                    ["Oak Town", 55.5, 3, 4, 9, 1.5], ["Fir", 44.5, 7, 8, "1,204", 0.5])
            + filler * 5
            + table(["Squad", "SoT", "SoT/90", "G/SoT"], ["Oak Town", 11, 5.5, 0.3], ["Fir", 6, 3, 1])
            + table(["Squad", "Gls", "SoT", "G/SoT"], ["vs Oak Town", 2, 8, 0.25], ["vs Fir", 5, 9, 0.5]))


@pytest.fixture(scope="module")
def crawl(spark):
    later = T0 + dt.timedelta(days=3)
    extra = [(20, S0, later, 200, profile_page(S1))]
    return Crawl(captures(spark, extra), starts(spark, ("l0", "l1")))


def test_features_carry_the_current_profile(spark, crawl):
    aliases = spark.createDataFrame([], "alias string, canonical string")
    rows = features_with_profiles(crawl, aliases).collect()
    assert sorted(r.row_index for r in rows) == list(range(8))
    assert {(r.start_id, r.club, r.rk, r.gls, r.gls_per_90, r.prgp, r.vs_gls, r.vs_g_per_sot) for r in rows} == {
        (0, "Oak Town", 1, 3, 1.5, 9, 2, 0.25)}
