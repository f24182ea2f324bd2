"""Stored tables: CSV exchange, a restartable log build and a log kept current."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.operators.captures import is_success, usable_captures
from formline.operators.extract import read_pages
from formline.plans.crawl import LOG_COLUMNS, Crawl, visit_rows
from formline.plans.form import FEATURE_COLUMNS, feature_table_of
from formline.session import path_exists, work_path
from formline.sources.csv import INDEX_FIELD, read_indexed_csv, write_indexed_csv
from formline.sources.tables import FIXTURE_LOG, crawl_starts, fixture_log, web_captures
from formline.streaming.store import bucket_of, merge_latest, read_latest

FEATURE_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("row_index", T.LongType()),
    T.StructField("match_date", T.DateType()), T.StructField("venue", T.IntegerType()),
    T.StructField("result", T.IntegerType()), T.StructField("gf", T.LongType()),
    T.StructField("ga", T.LongType()), T.StructField("opponent", T.StringType()),
    T.StructField("season", T.StringType()), T.StructField("opp_code", T.IntegerType()),
    T.StructField("club_code", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS if c.endswith("_rolling")],
    T.StructField("club", T.StringType()),
])


def log_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fixture log as indexed CSV and read it back with its schema."""
    path = work_path(spark, "fixture_log_csv")
    write_indexed_csv(fixture_log(spark, tables_dir), path, "row_index")
    return read_indexed_csv(spark, path, FIXTURE_LOG).drop(INDEX_FIELD)


def feature_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table as indexed CSV for training and read it back."""
    features, _ = feature_table_of(spark, tables_dir)
    path = work_path(spark, "feature_table_csv")
    write_indexed_csv(features.select(*FEATURE_COLUMNS), path, "row_index")
    return read_indexed_csv(spark, path, FEATURE_SCHEMA).drop(INDEX_FIELD)


# --- restartable build ------------------------------------------------------------

GROUP = "_fl_group"


def _stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, by this run or by an earlier one; split by group if it has groups."""
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if GROUP in df.columns:
            df.repartition(GROUP).write.mode("overwrite").partitionBy(GROUP).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def build_log_resumable(captures: DataFrame, starts: DataFrame, out_dir: str,
                        stop_after: int | None = None) -> bool:
    """Build the match log in groups of visits, recording each finished group.

    The read pages, their matches and the visits are written once under
    ``out_dir`` and reused by any rerun, so a restart repeats none of that work.
    Visits are grouped by club page, in about as many groups as a group has
    visits: both the number of jobs and what a stop can lose stay small as the
    log grows, and each job reads its own group alone.  A group's rows are
    written to their own folder, then a progress record listing its visits
    (start_id, hop, link position, club_url).  A rerun with the same ``out_dir``
    skips groups that have a progress record and redoes (overwrites) any other,
    so a stop at any point neither loses nor repeats visits.  ``stop_after`` ends
    the run after that many groups (used to exercise resuming).  Returns True
    once every group is done.
    """
    spark = starts.sparkSession
    pages = _stored_once(read_pages(usable_captures(captures), ["url"]), f"{out_dir}/pages")
    crawl = Crawl(None, starts, parsed=pages)
    crawled = _stored_once(crawl.visits, f"{out_dir}/crawled")
    groups = 1 + isqrt(crawled.count())

    def grouped(df: DataFrame, url: str, name: str) -> DataFrame:
        group = F.pmod(F.xxhash64(url), F.lit(groups)).cast("int")
        return _stored_once(df.withColumn(GROUP, group), f"{out_dir}/{name}")

    visits = grouped(crawled, "club_url", "visits")
    matches = grouped(crawl.match_rows, "url", "matches")
    done = _finished_batches(spark, out_dir)
    ran = 0
    for group in range(groups):
        if group in done:
            continue
        if stop_after is not None and ran >= stop_after:
            return False
        own_visits, own_matches = (df.where(F.col(GROUP) == group).drop(GROUP) for df in (visits, matches))
        visit_rows(own_visits, own_matches, with_visit=True).write.mode("overwrite").parquet(
            f"{out_dir}/rows/batch={group}")
        own_visits.select(*VISIT).write.mode("overwrite").parquet(f"{out_dir}/progress/batch={group}")
        ran += 1
    return True


def _finished_batches(spark: SparkSession, out_dir: str) -> set[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    progress = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/progress")
    fs = progress.getFileSystem(conf)
    if not fs.exists(progress):
        return set()
    done = set()
    for status in fs.listStatus(progress):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.add(int(name.split("=", 1)[1]))
    return done


def read_resumable_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The finished log: rows of batches that have a progress record."""
    done = sorted(_finished_batches(spark, out_dir))
    paths = [f"{out_dir}/rows/batch={b}" for b in done]
    return spark.read.parquet(*paths).select(*LOG_COLUMNS)


def match_log_resumable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the match log as a restartable job and return the finished log."""
    out = work_path(spark, "match_log_resumable")
    finished = build_log_resumable(web_captures(spark, tables_dir), crawl_starts(spark, tables_dir), out)
    assert finished
    return read_resumable_log(spark, out)


# --- keeping a stored log current -------------------------------------------------

VISIT = ["start_id", "hop", "link_pos", "club_url"]


def _visit_digest(log: DataFrame) -> DataFrame:
    """Per visit: row count and an order-free digest of its rows.

    The hash skips nulls, so each column's null flag is hashed too.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in LOG_COLUMNS], *[F.col(c).isNull() for c in LOG_COLUMNS])
    return log.groupBy(*VISIT).agg(F.count(F.lit(1)).alias("_fl_n"),
                                   F.sum(row_hash.cast("decimal(38,0)")).alias("_fl_sum"))


def merge_visits(stored: DataFrame, fresh: DataFrame, fresh_visits: DataFrame) -> DataFrame:
    """The stored log with every changed visit replaced by its fresh rows.

    ``stored`` and ``fresh`` carry the visit key columns.  A visit whose
    rows differ (by count and digest) takes its fresh rows; a visit no
    longer reached (absent from ``fresh_visits``) is removed; unchanged
    visits keep their stored rows.  No visit's rows appear twice.
    """
    old_d, new_d = _visit_digest(stored), _visit_digest(fresh)
    same = (old_d.join(new_d, VISIT + ["_fl_n", "_fl_sum"], "inner").select(*VISIT))
    reached = fresh_visits.select(*VISIT).distinct()
    keep = stored.join(same, VISIT, "left_semi").join(reached, VISIT, "left_semi")
    replace = fresh.join(same, VISIT, "left_anti")
    return keep.unionByName(replace)


class MatchLogStore:
    """A stored match log kept current as batches of captures arrive.

    Every successful capture is read once, when its batch arrives, and
    folded into a table that keeps the latest read copy of each URL.  After
    each batch the crawl runs over that table, and the stored log is merged by visit: a visit whose
    rows changed is replaced, a visit no longer reached is removed, and an
    unchanged visit keeps its rows.  Each batch writes a new version of the
    log, so a failed batch leaves the previous version intact.  A store opened on
    an existing folder goes on from the last finished version.
    """

    def __init__(self, spark: SparkSession, root: str, starts: DataFrame):
        self.spark, self.root, self.starts = spark, root, starts
        self.version = 0
        while path_exists(spark, f"{root}/log/v={self.version + 1}/_SUCCESS"):
            self.version += 1

    def add_captures(self, captures: DataFrame) -> DataFrame:
        ok = captures.where(is_success()).select("capture_id", "url", "captured_at", "html")
        read = read_pages(ok, ["capture_id", "url", "captured_at"]).withColumn(
            "bucket", bucket_of("url"))
        merge_latest(read, f"{self.root}/pages")
        self.version += 1
        crawl = Crawl(None, self.starts, parsed=read_latest(self.spark, f"{self.root}/pages"))
        fresh = crawl.log(with_visit=True)
        out = f"{self.root}/log/v={self.version}"
        if self.version == 1:
            fresh.write.mode("overwrite").parquet(out)
        else:
            stored = self.spark.read.parquet(f"{self.root}/log/v={self.version - 1}")
            merge_visits(stored, fresh, crawl.visits).write.mode("overwrite").parquet(out)
        return self.current()

    def current(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/log/v={self.version}").select(*LOG_COLUMNS)
