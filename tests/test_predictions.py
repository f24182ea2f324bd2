"""Predictions for fixtures to come, and the form they use."""

import datetime as dt

from formline.plans import form
from formline.sources.tables import FIXTURE_LOG

DAY = dt.date(2025, 8, 1)


def log_rows(spark, rows):
    """Made-up log rows from (log_id, club, day, gf, captured hour)."""
    full = [{"log_id": i, "club": club, "match_date": day and DAY + dt.timedelta(day), "gf": gf, "ga": 1,
             "captured_at": dt.datetime(2026, 1, 1, hour)} for i, club, day, gf, hour in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FIXTURE_LOG.fields) for r in full], FIXTURE_LOG)


def test_form_counts_each_played_match_once(spark):
    rows = [(k, "Oak", k, k, 0) for k in range(1, 11)]
    rows += [(20, "Oak", 10, 50, 5), (21, "Oak", None, 99, 9), (22, "Oak", 30, None, 9), (23, "Elm", 1, 4, 0)]
    found = {r.club: (r.matches, r.last_match_date, r.gf_form) for r in
             form.current_form_of(log_rows(spark, rows)).collect()}
    assert found == {"Oak": (8, DAY + dt.timedelta(10), (50 + sum(range(3, 10))) / 8),
                     "Elm": (1, DAY + dt.timedelta(1), 4.0)}
