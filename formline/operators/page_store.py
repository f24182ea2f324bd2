"""Pages that were read before, kept by capture and shared by all jobs.

Reading a page's tables and links is the dearest step of every job over captures.  The
store keeps what was read under the capture's id and a digest of its source, so a later
job reads only captures that are new to it.  Each addition is a folder of its own that
counts once it is complete; a page that two jobs read at the same time is used once.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.captures import is_success
from formline.operators.extract import read_pages
from formline.operators.ordering import materialize
from formline.session import checkpoint_dir, finished_folders

_KEY = ["capture_id", "digest"]


class PageStore:
    """The read copies of the usable captures of one table, or of the URLs it is filtered to.

    ``root`` is the folder of the store, by default one under the checkpoint folder that
    all jobs of an application share.  ``beside``, an expression over ``html``, is kept in
    ``usable`` for each page, from the same pass over the captures.
    """

    def __init__(self, captures: DataFrame, root: str | None = None, beside: Column | None = None):
        self.captures, self.spark = captures, captures.sparkSession
        self.root = root or f"{checkpoint_dir(self.spark).rstrip('/')}/formline/pages-read"
        self.beside = F.lit(None) if beside is None else beside

    def latest(self) -> DataFrame:
        """The latest successful capture of every URL, without its page."""
        best = self.captures.where(is_success()).groupBy("url").agg(F.max(F.struct(
            "captured_at", "capture_id", F.xxhash64("html").alias("digest"),
            F.octet_length("html").cast("long").alias("size"), self.beside.cast("string").alias("beside"))).alias("best"))
        return best.select("url", "best.*")

    @cached_property
    def usable(self) -> DataFrame:
        """:meth:`latest`, written once."""
        return materialize(self.latest(), "usable-pages")

    def _stored(self) -> DataFrame | None:
        parts = finished_folders(self.spark, self.root)
        return self.spark.read.option("basePath", self.root).parquet(*parts) if parts else None

    @staticmethod
    def _places(stored: DataFrame) -> DataFrame:
        """Where each capture's read copy lies."""
        return stored.groupBy(*_KEY).agg(F.min(F.struct("part", "row")).alias("place")).select(*_KEY, "place.*")

    def read(self, urls: DataFrame | None = None) -> DataFrame:
        """``url``, ``capture_id``, ``tables`` and ``anchors`` of the usable pages.

        ``urls`` (a column ``url``; repeats do no harm) narrows them down.  Pages that the
        store lacks are read now.
        """
        wanted = self.usable.select("url", *_KEY, "size")
        if urls is not None:
            wanted = wanted.join(urls.select("url"), "url", "left_semi")
        stored = self._stored()
        missing = wanted if stored is None else wanted.join(stored.select(*_KEY), _KEY, "left_anti")
        count, size = missing.agg(F.count("*"), F.sum("size")).first()
        if count or stored is None:
            pages = self.captures.where(is_success()).join(missing.select("url", "capture_id"), ["url", "capture_id"], "left_semi")
            read_pages(pages.withColumn("digest", F.xxhash64("html")), _KEY, size=size or 0).withColumn(
                "row", F.monotonically_increasing_id()).write.parquet(f"{self.root}/part={uuid.uuid4().hex}")
            stored = self._stored()
        # Written once, so that every later use of the pages is a single join.
        places = materialize(wanted.drop("size").join(
            self._places(stored.select(*_KEY, "part", "row")), _KEY), "page-places")
        return stored.drop(*_KEY).join(places, ["part", "row"]).select("url", "capture_id", "tables", "anchors")
