"""Whole results of jobs, worked out again in plain Python from the tables or from simpler jobs."""

import re
from html import unescape

import pytest

from formline.plans import form, pages


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def latest(spark, tables):
    """The latest usable capture of each URL."""
    found = {}
    for row in spark.read.parquet(f"{tables}/web_captures.parquet").collect():
        if row.http_status == 200 and row.html is not None:
            key = (row.captured_at, row.capture_id)
            if row.url not in found or key > (found[row.url].captured_at, found[row.url].capture_id):
                found[row.url] = row
    return found


def test_links_containing_squads(spark, tables, latest):
    want = []
    for url, row in latest.items():
        source = re.sub(r"(?s)<!--.*?-->", "", row.html)
        hrefs = [unescape(h) for h in re.findall(r"""<a\b[^>]*?\shref=["']([^"']*)["']""", source)]
        want += [(url, pos, h) for pos, h in enumerate(h for h in hrefs if "/squads/" in h)]
    got = [tuple(r) for r in pages.links_containing_squads(spark, tables).select("url", "pos", "href").collect()]
    assert want and sorted(got) == sorted(want)


@pytest.mark.parametrize("links, resolved", [(pages.club_links, pages.club_pages_resolved),
                                             (pages.shooting_links, pages.shooting_pages_resolved)])
def test_links_lead_to_the_latest_capture(spark, tables, latest, links, resolved):
    want = sorted((r.url, r.target, latest[r.target].capture_id, latest[r.target].captured_at)
                  for r in links(spark, tables).collect() if r.target in latest)
    got = sorted((r.url, r.target, r.capture_id, r.captured_at) for r in resolved(spark, tables).collect())
    assert want and got == want


def test_warmup_rows_name_what_was_filled(spark, tables):
    lagged = {r.log_id: r for r in form.lagged_means(spark, tables).collect()}
    want = {}
    for row in form.rolling_form(spark, tables).collect():
        filled = [m for m in form.FORM_METRICS
                  if row[f"{m}_rolling"] is not None and lagged[row.log_id][f"{m}_lagged"] is None]
        if filled:
            want[row.log_id] = filled
    assert want and {r.log_id: r.filled for r in form.warmup_rows(spark, tables).collect()} == want


def test_formatted_scores(spark, tables):
    row = form.formatted_scores(spark, tables).first()
    accuracy, precision = (job(spark, tables).first() for job in (form.rule_accuracy, form.rule_precision))
    assert row.accuracy_text == f"{accuracy.accuracy:.4f}"
    assert row.precision_text == f"{precision.precision:.4f}"
