"""Streaming jobs: rolling form, latest captures, match log, features, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formline.operators.captures import is_success
from formline.plans.crawl import LOG_COLUMNS, Crawl, crawled_parts
from formline.plans.form import FEATURE_COLUMNS, FORM_WINDOW, build_features, rolling_form_of
from formline.plans.pages import is_season_page
from formline.plans.profile import PROFILE_COLUMNS, profiles
from formline.operators.extract import read_pages
from formline.plans.pages import season_table_rows
from formline.sources.tables import FIXTURE_LOG
from formline.streaming.store import (BATCH, BUCKET, DEFAULT_BUCKETS, append_batch, bucket_of, merge_latest,
                                      read_latest, read_store, read_table, replace_buckets,
                                      replace_table, touched_buckets)

LOG_FIELDS = [f.name for f in FIXTURE_LOG.fields]


def run_stream(stream: DataFrame, job, checkpoint: str, available_now: bool = True,
               max_files: int | None = None) -> StreamingQuery:
    """Start ``job.process`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class RollingFormStream:
    """Rolling form per club, current as log rows arrive (late and repeated included).

    A late row changes the form of its club's later rows and, through
    back-fill, earlier ones; the whole club is recomputed, so the table
    always equals batch rolling form over every row seen.
    """

    def __init__(self, store: str, table: str, n: int = FORM_WINDOW,
                 buckets: int = DEFAULT_BUCKETS):
        self.store, self.table, self.n, self.buckets = store, table, n, buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LOG_FIELDS).withColumn(BUCKET, bucket_of("club", buckets=self.buckets))
        append_batch(rows, self.store, batch_id)
        touched = touched_buckets(rows)
        if not touched:
            return
        spark = batch.sparkSession
        seen = read_store(spark, self.store, touched)
        form = rolling_form_of(seen, self.n).withColumn(BUCKET, bucket_of("club", buckets=self.buckets))
        replace_buckets(form, self.table, touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table)


class LatestCapturesStream:
    """The latest successful capture of every URL, as fetch results arrive.

    The table itself is the state: a batch adds the successes that are newer
    than what it holds, and readers see the latest of each URL.  Failed fetches never enter; an older
    capture arriving late loses to the newer one already kept.
    """

    def __init__(self, table: str, buckets: int = DEFAULT_BUCKETS):
        self.table, self.buckets = table, buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ok = (batch.where(is_success()).select("capture_id", "url", "captured_at", "html")
              .withColumn(BUCKET, bucket_of("url", buckets=self.buckets)))
        merge_latest(ok, self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_latest(spark, self.table).select("url", "capture_id", "captured_at", "html")


class CapturesToLogStream:
    """The match log, rebuilt from the latest read copy of every page.

    Each successful capture is read (parsed) once, on arrival, and what the crawl
    looks at is folded into a table of the latest read copy per URL.  Per micro-batch the crawl
    runs over that table, so a page that arrives before the page linking to
    it, or a re-capture that replaces an older copy, is used exactly as a
    batch crawl would use it.
    """

    def __init__(self, starts: DataFrame, pages: str, table: str,
                 buckets: int = DEFAULT_BUCKETS):
        self.starts, self.pages, self.table, self.buckets = starts, pages, table, buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(is_success()).select("capture_id", "url", "captured_at", "html")
        read = crawled_parts(read_pages(ok, ["capture_id", "url", "captured_at"])).withColumn(
            BUCKET, bucket_of("url", buckets=self.buckets))
        if not merge_latest(read, self.pages):
            return
        spark = batch.sparkSession
        pages = read_latest(spark, self.pages)
        replace_table(Crawl(None, self.starts, parsed=pages).log(), self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table).select(*LOG_COLUMNS)


class FeatureTableStream:
    """The feature table and its code dictionary, current as log rows arrive.

    Codes follow sorted names and row numbers follow club and date order,
    so one new row can change values of rows already written; each batch
    therefore rewrites the table from the stored log.
    """

    def __init__(self, aliases: DataFrame, store: str, table: str):
        self.aliases, self.store, self.table = aliases, store, table

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # A batch that comes twice overwrites its own folder.
        batch.select(*LOG_FIELDS).write.mode("overwrite").parquet(f"{self.store}/{BATCH}={batch_id}")
        log = batch.sparkSession.read.schema(FIXTURE_LOG).parquet(self.store).select(*LOG_FIELDS)
        features, dictionary = build_features(log, self.aliases)
        replace_table(features.select(*FEATURE_COLUMNS), f"{self.table}/features")
        replace_table(dictionary, f"{self.table}/code_dictionary")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, f"{self.table}/features").select(*FEATURE_COLUMNS)


class SeasonProfileStream:
    """Season profiles, replaced page by page as season pages are re-captured.

    Each successful season-page capture is read once, on arrival, and folded
    into a table of the latest read copy per URL; a touched bucket's
    profiles are rebuilt from that table.
    """

    def __init__(self, pages: str, table: str, buckets: int = DEFAULT_BUCKETS):
        self.pages, self.table, self.buckets = pages, table, buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ok = (batch.where(is_success() & is_season_page())
              .select("capture_id", "url", "captured_at", "html"))
        read = read_pages(ok, ["capture_id", "url", "captured_at"], anchors=False).withColumn(
            BUCKET, bucket_of("url", buckets=self.buckets))
        touched = merge_latest(read, self.pages)
        if not touched:
            return
        spark = batch.sparkSession
        pages = read_latest(spark, self.pages, touched)
        rows = profiles(season_table_rows(pages)).withColumn(
            BUCKET, bucket_of("url", buckets=self.buckets))
        replace_buckets(rows, self.table, touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table).select(*PROFILE_COLUMNS)
