"""CSV exchange with an index column."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from formline.plans.crawl import Crawl
from formline.plans.storage import MatchLogStore, merge_visits
from formline.sources.csv import INDEX_FIELD, read_indexed_csv, write_indexed_csv
from formline.sources.tables import CRAWL_STARTS, WEB_CAPTURES, crawl_starts, web_captures

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("d", T.DateType()),
                       T.StructField("ts", T.TimestampNTZType())])


def test_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up rows: quotes, commas, an empty string, NaN, non-ASCII text and a line break.
    rows = [(1, 'Oak, "the" Town', 1.5, dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5, 678901)),
            (2, "", None, None, None),
            (5, "  spaces at both ends ", None, None, None),
            (3, None, float("nan"), dt.date(1999, 12, 31), dt.datetime(2021, 6, 1)),
            (4, "Ørø Ünited\nline two", -0.0001, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "csv")
    write_indexed_csv(df, path, "id")
    with open(next((tmp_path / "csv").glob("part-*.csv"))) as fh:
        assert fh.readline().startswith('"",id,name')
    back = read_indexed_csv(spark, path, SCHEMA).collect()
    got = {r["id"]: r for r in back}
    for row in rows:
        r = got[row[0]]
        assert r[INDEX_FIELD] == row[0]
        assert r["name"] == row[1] and r["d"] == row[3] and r["ts"] == row[4]
        if row[2] is None or row[2] != row[2]:
            assert r["x"] is None or r["x"] != r["x"]
        else:
            assert r["x"] == row[2]


def test_unparsable_field_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # A deliberately malformed file, made up for the test.
    (path / "part-0.csv").write_text('"",id,name,x,d,ts\n1,1,a,not-a-number,2020-01-01,\n')
    with pytest.raises(Exception):
        read_indexed_csv(spark, str(path), SCHEMA).collect()


def test_changed_visits_are_replaced(spark):
    """A value that moves to the next column changes the visit, though its digest has the same values."""
    schema = crawl_log_schema(spark)
    row = {f.name: None for f in schema.fields} | {"start_id": 1, "hop": 0, "link_pos": 0, "club_url": "u"}
    old, new = (spark.createDataFrame([tuple((row | more)[f.name] for f in schema.fields)], schema)
                for more in ({"xg": 1.2}, {"xga": 1.2}))
    merged = merge_visits(old, new, new).collect()
    assert [(r.xg, r.xga) for r in merged] == [(None, 1.2)]


def crawl_log_schema(spark):
    starts = spark.createDataFrame([], CRAWL_STARTS)
    fields = Crawl(spark.createDataFrame([], WEB_CAPTURES), starts).log(with_visit=True).schema
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields])


def test_log_store_starts_empty_and_survives_a_restart(spark, sf_0_01, tmp_path):
    captures = web_captures(spark, sf_0_01)
    starts = crawl_starts(spark, sf_0_01)
    root = str(tmp_path / "store")
    assert MatchLogStore(spark, root, starts).add_captures(captures.limit(0)).count() == 0
    first = MatchLogStore(spark, root, starts).add_captures(captures).count()
    again = MatchLogStore(spark, root, starts)
    assert (again.version, again.current().count()) == (2, first)
    assert first > 0
