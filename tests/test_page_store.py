"""Pages are read once, and only those that a crawl reaches."""

from formline.functions.html import read_page
from formline.operators.extract import TASK_BYTES, parse_tasks
from formline.operators.page_store import PageStore
from formline.plans import pages as P
from formline.plans.crawl import Crawl
from formline.session import finished_folders
from tests.test_crawl import A, A_SHOOT, B, FIXTURES, S0, S1, SITE, T0, captures, season, starts

# Pages made up for the test, which no start page leads to.
LOST_SEASON = f"{SITE}/en/comps/9/2024-2025/Lost-League-Stats"
LOST_CLUB = f"{SITE}/en/squads/z9/2024-2025/Lost-Club-Stats"
LOST = [(20, LOST_SEASON, T0, 200, season(S0, [LOST_CLUB])), (21, LOST_CLUB, T0, 200, FIXTURES)]


def read_ids(spark, root):
    parts = finished_folders(spark, root)
    return sorted(r.capture_id for r in spark.read.parquet(*parts).select("capture_id").collect())


def test_only_reached_pages_are_read_and_only_once(spark, tmp_path):
    root = str(tmp_path / "pages")
    table = captures(spark, extra=LOST)
    crawl = Crawl(table, starts(spark), store_root=root)
    whole = Crawl(None, starts(spark), parsed=PageStore(table, str(tmp_path / "all")).read())
    assert sorted(map(tuple, crawl.log().collect())) == sorted(map(tuple, whole.log().collect()))
    assert sorted(map(tuple, crawl.skipped_visits().collect())) == sorted(map(tuple, whole.skipped_visits().collect()))
    by_url = {r.url: r.capture_id for r in crawl._store.usable.collect()}
    assert read_ids(spark, root) == sorted(by_url[u] for u in (S0, S1, A, B, A_SHOOT))

    before = finished_folders(spark, root)
    again = Crawl(table, starts(spark), store_root=root)
    assert again.log().count() == crawl.log().count()
    assert {r.url for r in PageStore(table.where(P.is_club_page()), root).read().collect()} == {A, B, LOST_CLUB}
    assert len(finished_folders(spark, root)) == len(before) + 1  # the lost club alone
    assert read_ids(spark, root) == sorted(by_url[u] for u in (S0, S1, A, B, A_SHOOT, LOST_CLUB))


def test_same_id_with_another_page_is_read_anew(spark, tmp_path):
    root = str(tmp_path / "pages")
    one, two = (spark.createDataFrame([(1, S0, T0, 200, html)], captures(spark).schema)
                for html in ("<table><tr><td>old</td></tr></table>", "<table><tr><td>new</td></tr></table>"))
    texts = [[t.text for r in PageStore(table, root).read().collect() for t in r.tables] for table in (one, two, one)]
    assert texts == [["old"], ["new"], ["old"]]


def test_reduced_source_has_the_links_of_the_page(spark):
    # Made up for the test: links in comments, scripts and attributes, and oddly written ones.
    pages = [
        '<!-- <a class="prev" href="/no">x</a> --><a class="prev" href="/yes">x</a>',
        '<script>"<a class=prev href=/no>"</script><A  CLASS=\'big prev\'\nHREF=\'/yes\' title="a > b">x</A>',
        '<div title="<a class=\'prev\' href=\'/no\'>">x</div><a class="&#112;rev" href="/yes">x</a>',
        '<textarea><a class="prev" href="/no"></textarea><a class="prev" href="/yes">',
        '<abbr class="prev" href="/no"></abbr><a href="/other">x</a><a/class="prev" href="/yes">',
        '<p>no link</p>', '', '<a class="prev"', '<!-- <a class="prev" href="/no">',
        f'<a href="/x">x</a><a href="/en/squads/1/matchlogs{P.SHOOTING_MARK}A">log</a>',
    ]
    rows = spark.createDataFrame([(k, html) for k, html in enumerate(pages)], "k int, html string")
    wanted = [lambda a: "prev" in a["classes"], lambda a: P.SHOOTING_MARK in (a["href"] or "")]
    for row in rows.select("html", P.leading_tags().alias("tags")).collect():
        for mark in wanted:
            full, reduced = ([a["href"] for a in read_page(html)[1] if mark(a)] for html in (row.html, row.tags))
            assert full == reduced, row.html


def test_a_task_reads_the_same_however_many_pages():
    assert parse_tasks(0, 8) == 1
    assert parse_tasks(1 << 20, 8) == 16
    for size in (1 << 30, 1 << 40):
        assert size / parse_tasks(size, 8) == TASK_BYTES
