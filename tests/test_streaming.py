"""Streaming jobs over small made-up arrivals equal the batch jobs over all rows."""

import datetime as dt
import json

import pytest

from formline.operators.captures import usable_captures
from formline.plans.form import FEATURE_COLUMNS, build_features, rolling_form_of
from formline.sources.tables import FIXTURE_LOG, WEB_CAPTURES
from formline.streaming.jobs import FeatureTableStream, LatestCapturesStream, RollingFormStream, run_stream

D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 6, 1)


def _log_row(log_id, club, day, gf, captured_days):
    return (log_id, 0, None if day is None else D + dt.timedelta(days=day), "L", "Home", "W", gf, 0,
            "Opp", None, None, float("nan") if gf == 2 else 50.0, 10, 3, 30.0, 0.1, 0.3, "2023-2024",
            club, T + dt.timedelta(days=captured_days))


def _arrive(spark, batches, schema, folder):
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_rolling_form_stream_with_late_and_repeated_rows(spark, tmp_path):
    first = [_log_row(i, "Hot", i * 3, i % 4, 0) for i in range(12)] + [_log_row(100, "Cold", 1, 1, 0)]
    late = [_log_row(200, "Hot", 4, 3, 5), _log_row(201, "Hot", None, 1, 5)]  # dated between earlier rows
    repeated = [_log_row(300 + i, "Hot", i * 3, i % 4, 9) for i in range(3)] + [_log_row(400, "Cold", 0, 2, 9)]
    stream = _arrive(spark, [first, late, repeated], FIXTURE_LOG, str(tmp_path / "in"))
    job = RollingFormStream(str(tmp_path / "store"), str(tmp_path / "table"), buckets=4)
    run_stream(stream, job, str(tmp_path / "ckpt")).awaitTermination()
    everything = spark.createDataFrame(first + late + repeated, FIXTURE_LOG)
    want = sorted(map(tuple, rolling_form_of(everything).collect()))
    got = sorted(map(tuple, job.read(spark).select(*rolling_form_of(everything).columns).collect()))
    assert len(got) == len(want) == 19
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert all((a is None and b is None) or abs(a - b) < 1e-12 for a, b in zip(g[3:], w[3:]))


def test_restart_continues_without_repeats(spark, tmp_path):
    rows = [_log_row(i, "Hot", i, 1, 0) for i in range(6)]
    folder = str(tmp_path / "in")
    job = RollingFormStream(str(tmp_path / "store"), str(tmp_path / "table"), buckets=2)
    ckpt = str(tmp_path / "ckpt")
    run_stream(_arrive(spark, [rows[:3]], FIXTURE_LOG, folder), job, ckpt).awaitTermination()
    run_stream(_arrive(spark, [rows[3:]], FIXTURE_LOG, folder), job, ckpt).awaitTermination()
    assert sorted(r.log_id for r in job.read(spark).collect()) == list(range(6))


def test_latest_captures_stream(spark, tmp_path):
    def cap(cid, url, hours, status, html):
        return (cid, url, T + dt.timedelta(hours=hours), status, html)
    batches = [
        [cap(1, "u1", 5, 200, "new"), cap(2, "u2", 1, 500, None)],
        [cap(3, "u1", 1, 200, "old, arrives late"), cap(4, "u1", 9, 429, "<p/>"), cap(5, "u2", 2, 200, None)],
        [cap(6, "u2", 3, 200, "ok"), cap(7, "u3", 0, 404, "x"), cap(8, "u1", 5, 200, "same time, larger id")],
    ]
    stream = _arrive(spark, batches, WEB_CAPTURES, str(tmp_path / "in"))
    job = LatestCapturesStream(str(tmp_path / "table"), buckets=3)
    run_stream(stream, job, str(tmp_path / "ckpt")).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], WEB_CAPTURES)
    want = sorted(map(tuple, usable_captures(everything).collect()))
    assert sorted(map(tuple, job.read(spark).collect())) == want
    assert {r.url: r.capture_id for r in job.read(spark).collect()} == {"u1": 8, "u2": 6}


def test_feature_table_stream_equals_the_batch_table(spark, tmp_path):
    first = [_log_row(i, "Hot", i * 3, i % 4, 0) for i in range(12)]
    late = [_log_row(100, "Cold", 1, 1, 5), _log_row(200, "Hot", 4, 3, 5)]
    aliases = spark.createDataFrame([("Opp", "Cold")], "alias string, canonical string")
    job = FeatureTableStream(aliases, str(tmp_path / "store"), str(tmp_path / "table"))
    for k, rows in enumerate([first, late, late[:0]]):
        job.process(spark.createDataFrame(rows, FIXTURE_LOG), k)
    job.process(spark.createDataFrame(late, FIXTURE_LOG), 1)  # a batch that comes twice changes nothing
    want, _ = build_features(spark.createDataFrame(first + late, FIXTURE_LOG), aliases)
    assert sorted(map(str, job.read(spark).collect())) == sorted(map(str, want.select(*FEATURE_COLUMNS).collect()))
