"""The per-page reader and the Spark selections over its output."""

import random

from pyspark.sql import functions as F

from formline.functions import html
from formline.functions.html import read_page
from formline.operators import extract as X
from formline.plans.pages import fixtures_rows, shooting_rows
from formline.plans.profile import standard_stats

# A made-up page for the test: a commented-out table, two links and one stats table.
GOLDEN = """<!-- <table><tr><td>Shooting</td></tr></table> -->
<a class="button prev" href="/season/1">Earlier</a>
<a href="/squads/9/Yew-Stats">Yew</a>
<table class="wide stats_table">
  <caption>Shooting &amp; passing</caption>
  <thead>
    <tr><th></th><th colspan="2">Total</th><th>Per 90</th></tr>
    <tr><th>Squad</th><th>Gls</th><th>PrgP</th><th>Gls</th></tr>
  </thead>
  <tbody>
    <tr><th><a href="/squads/1/Oak-Town-Stats">Oak</a></th><td>57</td><td>1,204</td><td>1.50</td></tr>
    <tr><th>Elm</th><td></td><td>980</td></tr>
  </tbody>
  <tfoot><tr><th></th><td>57</td><td>2,184</td><td></td></tr></tfoot>
</table>"""


def test_golden_page():
    tables, anchors = read_page(GOLDEN)
    assert len(tables) == 1
    t = tables[0]
    assert t["labels"] == ["Squad", "Gls", "PrgP", "Gls"]
    assert t["rows"] == [["Oak", "57", "1,204", "1.50"], ["Elm", None, "980", None],
                         [None, "57", "2,184", None]]
    assert "Shooting & passing" in t["text"]
    assert [a["href"] for a in anchors] == ["/season/1", "/squads/9/Yew-Stats", "/squads/1/Oak-Town-Stats"]
    assert anchors[2]["tables"] == [0] and anchors[1]["tables"] == []


def test_spans_missing_end_tags_nested_and_headless_tables():
    html = ("<table><tr><th>A<th>B<th>C<tr><td rowspan=2>x<td colspan=2>y"
            "<tr><td>1<td>2</table>"
            "<table><tr><td>no <b>header</b>\n  here</td><td>&lt;b&gt;</td></tr>"
            "<tr><td><table class='inner'><tr><th>I</th></tr><tr><td>in</td></tr></table></td></tr></table>"
            "<p>no table here</p>")
    tables, _ = read_page(html)
    assert [t["table_idx"] for t in tables] == [0, 1, 2]
    first, outer, inner = tables
    assert first["labels"] == ["A", "B", "C"]
    assert first["rows"] == [["x", "y", "y"], ["x", "1", "2"]]
    assert outer["labels"] == []
    assert outer["rows"][0] == ["no header here", "<b>"]
    assert inner["labels"] == ["I"] and inner["rows"] == [["in"]]
    assert "in" in outer["text"]


def test_long_spans_keep_every_cell():
    tables, _ = read_page("<table><tr><td colspan=1500>x<td>y</table>")
    assert tables[0]["rows"] == [["x"] * 1500 + ["y"]]


def test_null_and_empty_pages():
    assert read_page(None) == ([], [])
    assert read_page("") == ([], [])
    assert read_page("<html><!-- <table><tr><td>x</td></tr></table> --></html>")[0] == []


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string")


def test_spark_selections(spark):
    pages = _pages(spark, [("p1", GOLDEN), ("p2", None), ("p3", "<table><tr><td>x</td></tr></table>")])
    parsed = X.read_pages(pages, ["url"])
    first = parsed.select("url", X.first_table_with_text("tables", "Shooting")["table_idx"].alias("i"))
    assert {r["url"]: r["i"] for r in first.collect()} == {"p1": 0, "p2": None, "p3": None}
    links = X.explode_links(parsed.select("url", "anchors", X.first_table_with_class(
        "tables", "stats_table")["table_idx"].alias("t")),
        F.coalesce(X.links_in_table("anchors", F.col("t"), "/squads/"), F.array()), ["url"])
    got = [(r["url"], r["pos"], r["href"], r["target"]) for r in links.collect()]
    assert got == [("p1", 0, "/squads/1/Oak-Town-Stats",
                    "https://stats.example.net/squads/1/Oak-Town-Stats")]
    prev = parsed.select("url", X.first_href("anchors", X.has_class("prev")).alias("h")).collect()
    assert {r["url"]: r["h"] for r in prev} == {"p1": "/season/1", "p2": None, "p3": None}


def test_typed_tables(spark):
    # Made-up fixtures and shooting tables with a cup score, an impossible date and junk cells.
    fixtures = ("<table><caption>Scores &amp; Fixtures</caption><thead><tr><th>Date</th><th>Comp</th>"
                "<th>Venue</th><th>Result</th><th>GF</th><th>GA</th><th>Opponent</th><th>xG</th>"
                "<th>xGA</th><th>Poss</th></tr></thead><tbody>"
                "<tr><th>2020-08-10</th><td>League</td><td>Home</td><td>W</td><td>1 (4)</td>"
                "<td>0</td><td>Oak Utd</td><td>1,0.5</td><td></td><td>55</td></tr>"
                "<tr><th></th><td>Cup</td><td>Away</td><td></td><td></td><td></td><td>Elm</td></tr>"
                "<tr><th>2020-02-30</th><td>League</td><td>Away</td><td>L</td><td>x</td><td>2</td>"
                "<td>Elm</td><td>0.1</td><td>0.2</td><td>n/a</td></tr></tbody></table>")
    pages = _pages(spark, [("club", fixtures)])
    rows = fixtures_rows(X.read_pages(pages, ["url"])).orderBy("row_idx").collect()
    assert [(str(r.match_date), r.comp, r.gf, r.ga, r.xg, r.xga, r.poss) for r in rows] == [
        ("2020-08-10", "League", 1, 0, 10.5, None, 55.0),
        ("None", "Cup", None, None, None, None, None),
        ("None", "League", None, 2, 0.1, 0.2, None)]
    shooting = ("<table><caption>Shooting log</caption><thead><tr><th colspan=2></th><th colspan=5>"
                "Standard</th></tr><tr><th>Date</th><th>Comp</th><th>Sh</th><th>SoT</th><th>SoT%</th>"
                "<th>G/Sh</th><th>G/SoT</th></tr></thead><tbody><tr><th>2020-08-10</th><td>L</td>"
                "<td>1,204</td><td>3</td><td>25.0</td><td>0.1</td><td></td></tr></tbody>"
                "<tfoot><tr><th></th><td></td><td>12</td><td>3</td></tr></tfoot></table>")
    rows = shooting_rows(X.read_pages(_pages(spark, [("s", shooting)]), ["url"])).orderBy("row_idx").collect()
    assert [(r.row_idx, r.match_date is None, r.sh, r.sot, r.sot_pct, r.g_per_sh, r.g_per_sot)
            for r in rows] == [(0, False, 1204, 3, 25.0, 0.1, None), (1, True, 12, 3, None, None, None)]


def test_repeated_labels_by_occurrence(spark):
    page = ("<table><tr><th>x</th></tr></table><table><tr><th>y</th></tr></table>"
            "<table><thead><tr><th>Squad</th><th>Poss</th><th>Gls</th><th>G+A</th><th>PrgP</th>"
            "<th>Gls</th><th>G+A</th></tr></thead><tbody><tr><td>Oak</td><td>50.5</td><td>1,204</td>"
            "<td>7</td><td>3</td><td>1.50</td><td>2.1</td></tr></tbody></table>")
    from formline.plans.pages import season_table_rows
    rows = season_table_rows(X.read_pages(_pages(spark, [("s", page)]), ["url"]))
    out = standard_stats(rows).collect()
    assert [(r.squad, r.poss, r.gls, r.gls_per_90, r.g_plus_a, r.prgp) for r in out] == [
        ("Oak", 50.5, 1204, 1.5, 7, 3)]


def test_plain_pages_skip_the_slow_parser(monkeypatch):
    want = html.read_page(GOLDEN)
    script = "<script>if (a < b) document.write('<table>')</script><title>Oak &amp; Elm</title>"
    monkeypatch.setattr(html._PageReader, "feed", None)
    assert html.read_page("<!DOCTYPE html>" + script + GOLDEN) == want


def test_plain_and_slow_readers_agree(monkeypatch):
    """Made-up scraps of good and broken markup, put together at random."""
    scraps = ["<table class='a b'>", "<table>", "</table>", "</table>", "<tr>", "<td>", "</td>", "<TH colspan=2>", "<td/>", "<tfoot>",
              '<a href="/p?a=1&amp;b=2">', "<a class=prev HREF='/x>y'>", "</a>", "a &lt; b", "&amp", " text ", "< b", ">", "<br/>",
              "<!-- c -->", "<!-- a--b -->", "<!-->", "<script>a<b</script>", "<script>", "<title>T</title>", "<title>", "</td x>",
              '<a b="c"d="e">', "<textarea><td></textarea>", "<!doctype html>", "<![CDATA[x]]>"]
    rng = random.Random(3)
    pages = ["".join(rng.choices(scraps, k=rng.randrange(1, 12))) + "</table>" for _ in range(5000)]
    found = [html.read_page(page) for page in pages]
    assert sum(html._read_plain(page) is not None for page in pages) > 500
    monkeypatch.setattr(html, "_read_plain", lambda page: None)
    assert found == [html.read_page(page) for page in pages]
