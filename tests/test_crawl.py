"""The crawl over a small made-up site: chain, visits, match log and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formline.plans.crawl import Crawl
from formline.plans.storage import (MatchLogStore, build_log_resumable, merge_visits,
                                     read_resumable_log)

# Every page below is made up for the test.
SITE = "https://stats.example.net"
S0 = f"{SITE}/en/comps/1/2024-2025/Test-League-Stats"
S1 = f"{SITE}/en/comps/1/2023-2024/Test-League-Stats"
A = f"{SITE}/en/squads/a1/2024-2025/Oak-Town-Stats"
B = f"{SITE}/en/squads/b1/2024-2025/Elm-Stats"
C = f"{SITE}/en/squads/c1/2024-2025/Yew-Stats"
A_SHOOT = f"{SITE}/en/squads/a1/2024-2025/matchlogs/all_comps/shooting/Oak-Town-Match-Logs"


def season(prev, clubs):
    links = "".join(f'<tr><td><a href="{c[len(SITE):]}">{c}</a></td></tr>' for c in clubs)
    return (f'<a class="button prev" href="{prev[len(SITE):]}">Prev</a>'
            f'<table class="stats_table"><thead><tr><th>Squad</th></tr></thead><tbody>{links}'
            f'</tbody></table>')


FIXTURES = ("<table><caption>Scores &amp; Fixtures</caption><thead><tr><th>Date</th><th>Comp</th>"
            "<th>Venue</th><th>Result</th><th>GF</th><th>GA</th><th>Opponent</th><th>xG</th>"
            "<th>xGA</th><th>Poss</th></tr></thead><tbody>"
            "<tr><th>2024-08-01</th><td>Test League</td><td>Home</td><td>W</td><td>2</td><td>0</td>"
            "<td>Elm</td><td>1.0</td><td>0.5</td><td>60</td></tr>"
            "<tr><th>2024-08-05</th><td>Cup</td><td>Away</td><td>D</td><td>1</td><td>1</td>"
            "<td>Yew</td><td></td><td></td><td>50</td></tr>"
            "<tr><th>2024-08-09</th><td>Test League</td><td>Away</td><td>L</td><td>0</td><td>1</td>"
            "<td>Elm</td><td>0.2</td><td>1.1</td><td>40</td></tr>"
            "<tr><th></th><td>Test League</td><td>Home</td><td></td><td></td><td></td>"
            "<td>Yew</td><td></td><td></td><td></td></tr></tbody></table>")
SHOOTING = ("<table><caption>Shooting</caption><thead><tr><th>Date</th><th>Sh</th><th>SoT</th>"
            "<th>SoT%</th><th>G/Sh</th><th>G/SoT</th></tr></thead><tbody>"
            "<tr><th>2024-08-01</th><td>10</td><td>4</td><td>40.0</td><td>0.2</td><td>0.5</td></tr>"
            "<tr><th>2024-08-05</th><td>5</td><td>1</td><td>20.0</td><td>0.2</td><td>1.0</td></tr>"
            "<tr><th>2024-08-09</th><td>8</td><td>0</td><td>0.0</td><td>0.0</td><td></td></tr>"
            "<tr><th>2024-08-09</th><td>9</td><td>1</td><td>11.1</td><td>0.0</td><td>0.0</td></tr>"
            "</tbody><tfoot><tr><th></th><td>32</td><td>6</td></tr></tfoot></table>")

T0 = dt.datetime(2025, 1, 1)


def captures(spark, extra=()):
    rows = [
        (1, S0, T0, 200, season(S1, [A, A, B, C])),
        (2, S1, T0, 200, season(S0, [A])),
        (3, A, T0, 200, FIXTURES + f'<a href="{A_SHOOT[len(SITE):]}">Shooting</a>'),
        (4, A_SHOOT, T0, 200, SHOOTING),
        (5, B, T0, 200, FIXTURES),
        (6, C, T0, 404, "gone"),
        (7, A, T0 - dt.timedelta(days=1), 200, "<p>older copy</p>"),
        (8, A, T0 + dt.timedelta(days=1), 500, None),
        *extra,
    ]
    return spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp_ntz, "
                                       "http_status int, html string")


def starts(spark, labels=("l0", "l1", "l2", "l3")):
    return spark.createDataFrame([(0, S0, "Test League", list(labels), T0)],
                                 "start_id long, url string, competition string, "
                                 "labels array<string>, added_at timestamp_ntz")


@pytest.fixture(scope="module")
def crawl(spark):
    return Crawl(captures(spark), starts(spark))


def test_chain_follows_loops_one_hop_per_label(crawl):
    got = sorted((r.hop, r.season, r.url) for r in crawl.chain.collect())
    assert got == [(0, "l0", S0), (1, "l1", S1), (2, "l2", S0), (3, "l3", S1)]


def test_match_log(crawl):
    rows = crawl.log().collect()
    # Club A is linked twice from S0 (hops 0 and 2) and once from S1 (hops 1 and 3):
    # six visits.  Each keeps the two dated league matches (the second has two shooting
    # rows of its date) and the undated league row, which pairs with the undated footer.
    per_visit = {}
    for r in rows:
        per_visit.setdefault((r.hop, r.club_url), []).append((r.row_index, r.shooting_row))
    assert {k: sorted(v) for k, v in per_visit.items() if k[1] == A} == {
        (h, A): sorted([(0, 0), (2, 2), (2, 3), (3, 4)] * (2 if h in (0, 2) else 1)) for h in range(4)}
    assert all(r.club == "Oak Town" and r.comp == "Test League" for r in rows)
    assert {r.season for r in rows} == {"l0", "l1", "l2", "l3"}


def test_skipped_visits_and_frontier(crawl):
    skipped = sorted((r.hop, r.club_url, r.reason) for r in crawl.skipped_visits().collect())
    assert skipped == [(0, B, "no_link"), (0, C, "no_club_page"),
                       (2, B, "no_link"), (2, C, "no_club_page")]
    frontier = [(r.url, r.kind, r.latest_status) for r in crawl.frontier().collect()]
    assert frontier == [(C, "club", 404)]


def test_resumable_build_equals_one_shot(spark, crawl, tmp_path):
    out = str(tmp_path / "log")
    assert not build_log_resumable(captures(spark), starts(spark), out, stop_after=1)
    assert not build_log_resumable(captures(spark), starts(spark), out, stop_after=1)
    assert build_log_resumable(captures(spark), starts(spark), out)
    got = sorted(tuple(r) for r in read_resumable_log(spark, out).collect())
    assert got == sorted(tuple(r) for r in crawl.log().collect())


def test_merge_replaces_changed_visits_only(spark, crawl):
    later = Crawl(captures(spark, extra=[
        (9, B, T0 + dt.timedelta(days=2), 200, FIXTURES + f'<a href="{A_SHOOT[len(SITE):]}">s</a>')]),
        starts(spark))
    stored = crawl.log(with_visit=True)
    merged = merge_visits(stored, later.log(with_visit=True), later.visits)
    cols = [c for c in merged.columns if c != "link_pos"]
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(
        tuple(r) for r in later.log().select(*cols).collect())


def test_log_store_two_batches_equal_one_crawl(spark, tmp_path):
    later_club_b = (9, B, T0 + dt.timedelta(days=2), 200,
                    FIXTURES + f'<a href="{A_SHOOT[len(SITE):]}">s</a>')
    everything = captures(spark, extra=[later_club_b])
    store = MatchLogStore(spark, str(tmp_path / "store"), starts(spark))
    first = store.add_captures(everything.where(F.col("capture_id") != 9))
    assert sorted(map(tuple, first.collect())) == sorted(
        map(tuple, Crawl(captures(spark), starts(spark)).log().collect()))
    merged = store.add_captures(everything.where(F.col("capture_id") == 9))
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, Crawl(everything, starts(spark)).log().collect()))
