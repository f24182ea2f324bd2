"""The crawl over captured pages and the match log it builds.

A crawl starts from each row of ``crawl_starts`` at the newest season page
of one competition and walks back through "previous season" links, one
hop per season label.  Every club link in the standings table of a reached
season page is a *visit*; a visit's match rows are the fixtures of the
club page joined on the date to the rows of the club's shooting log, kept
when their competition is the start's competition.

One pass over the captures picks out the tags that can lead on, and this link index alone
tells which pages the crawl reaches.  Only these are read: first the season pages, then the
club pages they link and the shooting logs of those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.names import name_from_url
from formline.operators.captures import latest_status
from formline.operators.extract import (anchors_where, first_table_with_class, first_table_with_text, has_class,
                                        href_contains, read_pages)
from formline.operators.ordering import materialize
from formline.operators.page_store import PageStore
from formline.plans import pages as P
from formline.session import work_path
from formline.sources.tables import crawl_starts, web_captures

LOG_COLUMNS = ["start_id", "hop", "club_url", "row_index", "shooting_row", "match_date", "comp",
               "venue", "result", "gf", "ga", "opponent", "xg", "xga", "poss", "sh", "sot",
               "sot_pct", "g_per_sh", "g_per_sot", "season", "club"]
VISIT_KEY = ["start_id", "hop", "link_pos"]


class Crawl:
    """The crawl of one set of captures from one set of start pages."""

    def __init__(self, captures: DataFrame | None, starts: DataFrame,
                 parsed: DataFrame | None = None, store_root: str | None = None):
        """``parsed`` (url, tables, anchors), when given, holds the already read
        usable pages and replaces reading ``captures``.  ``store_root`` names the
        folder of the store of read pages."""
        if captures is None and parsed is None:
            raise ValueError("give captures or parsed pages")
        self.captures = captures
        self.starts = starts
        self.spark = starts.sparkSession
        self._parsed = parsed
        self._store = None if parsed is not None else PageStore(captures, store_root, beside=P.leading_tags())

    # -- pages ------------------------------------------------------------------
    @cached_property
    def usable_urls(self) -> DataFrame:
        if self._store is None:
            return self._parsed.select("url").distinct().checkpoint(eager=True)
        return self._store.usable.select("url")

    @cached_property
    def links(self) -> DataFrame:
        """The link index: each usable page's anchors that can lead on, in document order."""
        if self._store is None:
            return self._parsed.select("url", "anchors")
        tags = self._store.usable.where("beside <> ''").select("url", F.col("beside").alias("html"))
        size = tags.agg(F.sum(F.octet_length("html"))).first()[0] or 0
        return materialize(read_pages(tags, ["url"], tables=False, size=size).select("url", "anchors"), "page_links")

    def _read(self, urls: DataFrame) -> DataFrame:
        if self._store is None:
            return self._parsed.select("url", "tables", "anchors")
        return self._store.read(urls)

    @cached_property
    def season_pages(self) -> DataFrame:
        """The season pages that a chain reaches."""
        return self._read(self.chain.select("url")).where(P.is_season_page())

    @cached_property
    def _visited(self) -> DataFrame:
        """The club pages that the crawl visits, and the shooting logs they link."""
        clubs = self.visits.select(F.col("club_url").alias("url"))
        return self._read(clubs.unionByName(
            self.shooting_links.join(clubs, "url", "left_semi").select(F.col("target").alias("url"))))

    @cached_property
    def club_pages(self) -> DataFrame:
        return self._visited.where(P.is_club_page())

    @cached_property
    def shooting_pages(self) -> DataFrame:
        return self._visited.where(P.is_shooting_page())

    # -- chain --------------------------------------------------------------------
    @cached_property
    def _chain(self) -> tuple[DataFrame, DataFrame]:
        """Reached hops, and hops whose page has no usable capture."""
        starts = self.starts.select("start_id", "url", "labels", "competition")
        longest = starts.agg(F.max(F.size("labels"))).first()[0] or 0
        edges = P.prev_link_rows(self.links).checkpoint(eager=True)
        frontier = starts.withColumn("hop", F.lit(0))
        reached, lost = [], []
        for hop in range(max(longest, 1)):
            frontier = frontier.checkpoint(eager=True)
            ok = frontier.join(self.usable_urls, "url", "left_semi")
            reached.append(ok)
            lost.append(frontier.join(self.usable_urls, "url", "left_anti"))
            if hop + 1 >= longest:
                break
            frontier = (ok.where(F.size("labels") > hop + 1).join(edges, "url", "inner")
                        .select("start_id", F.col("prev_url").alias("url"), "labels",
                                "competition", F.lit(hop + 1).alias("hop")))
        return _union(reached), _union(lost)

    @cached_property
    def chain(self) -> DataFrame:
        """start_id, hop, season label and url of every reached hop."""
        reached, _ = self._chain
        return reached.select("start_id", F.col("hop").cast("int").alias("hop"),
                              F.get(F.col("labels"), F.col("hop")).alias("season"),
                              "url", "competition")

    # -- visits and match rows ----------------------------------------------------
    @cached_property
    def visits(self) -> DataFrame:
        """One row per club link on a reached season page."""
        links = P.club_link_rows(self.season_pages).select(
            F.col("url").alias("_fl_page"), F.col("pos").alias("link_pos"),
            F.col("target").alias("club_url"))
        visits = (self.chain.join(links, self.chain["url"] == links["_fl_page"], "inner")
                  .select("start_id", "hop", "season", "competition", "link_pos", "club_url"))
        return materialize(visits, "visits")  # narrow rows that all later steps use

    @cached_property
    def shooting_links(self) -> DataFrame:
        """Each club page's first link to its shooting log."""
        return P.shooting_link_rows(self.links.where(P.is_club_page()))

    @cached_property
    def match_rows(self) -> DataFrame:
        """Per club page, fixture rows joined to shooting rows (all competitions)."""
        return P.match_stats(P.fixtures_rows(self.club_pages), self.shooting_links,
                             P.shooting_rows(self.shooting_pages))

    def log(self, with_visit: bool = False) -> DataFrame:
        """The match log: one row per visit and kept fixture-shooting pair."""
        return visit_rows(self.visits, self.match_rows, with_visit)

    # -- reports --------------------------------------------------------------------
    def skipped_visits(self) -> DataFrame:
        """Visits whose fixture-shooting join is empty, with the first reason."""
        ok = self.usable_urls.withColumn("_fl_ok", F.lit(True))
        clubs = self.club_pages.select(
            F.col("url").alias("_fl_club"),
            first_table_with_text("tables", P.FIXTURES_CAPTION).isNotNull().alias("_fl_fix"))
        links = self.shooting_links.select(F.col("url").alias("_fl_l"), F.col("target").alias("_fl_t"))
        shoots = self.shooting_pages.select(
            F.col("url").alias("_fl_s"),
            first_table_with_text("tables", P.SHOOTING_CAPTION).isNotNull().alias("_fl_tab"))
        joined = self.match_rows.groupBy(F.col("url").alias("_fl_m")).agg(F.count(F.lit(1)).alias("_fl_n"))
        v = self.visits
        v = v.join(ok.withColumnRenamed("url", "_fl_u").withColumnRenamed("_fl_ok", "_fl_page"),
                   v["club_url"] == F.col("_fl_u"), "left")
        v = v.join(clubs, v["club_url"] == clubs["_fl_club"], "left")
        v = v.join(links, v["club_url"] == links["_fl_l"], "left")
        v = v.join(ok.withColumnRenamed("url", "_fl_su").withColumnRenamed("_fl_ok", "_fl_shoot_ok"),
                   v["_fl_t"] == F.col("_fl_su"), "left")
        v = v.join(shoots, v["_fl_t"] == shoots["_fl_s"], "left")
        v = v.join(joined, v["club_url"] == joined["_fl_m"], "left")
        reason = (F.when(F.col("_fl_page").isNull(), "no_club_page")
                  .when(~F.coalesce(F.col("_fl_fix"), F.lit(False)), "no_fixtures")
                  .when(F.col("_fl_t").isNull(), "no_link")
                  .when(F.col("_fl_shoot_ok").isNull(), "no_shooting_page")
                  .when(~F.coalesce(F.col("_fl_tab"), F.lit(False)), "no_shooting_table")
                  .otherwise("no_match"))
        return (v.where(F.coalesce(F.col("_fl_n"), F.lit(0)) == 0)
                .select("start_id", "hop", "club_url", reason.alias("reason")))

    def frontier(self) -> DataFrame:
        """Needed pages without a usable capture, with their kind and last status."""
        reached, lost = self._chain
        needed = (reached.select("url").unionByName(lost.select("url"))
                  .unionByName(self.visits.select(F.col("club_url").alias("url"))))
        club_targets = (self.visits.select("club_url").distinct()
                        .join(self.shooting_links, F.col("club_url") == self.shooting_links["url"])
                        .where(F.col("target").isNotNull()).select(F.col("target").alias("url")))
        needed = needed.unionByName(club_targets).distinct()
        missing = needed.join(self.usable_urls, "url", "left_anti")
        kind = (F.when(F.col("url").contains(P.SEASON_MARK), "season")
                .when(F.col("url").contains(P.SHOOTING_MARK), "shooting").otherwise("club"))
        status = latest_status(self.captures).select("url", "latest_status")
        return missing.join(status, "url", "left").select("url", kind.alias("kind"), "latest_status")


def visit_rows(visits: DataFrame, match_rows: DataFrame, with_visit: bool = False) -> DataFrame:
    """Log rows of the visits: the club page's matches in the start's competition."""
    m = match_rows.withColumnRenamed("url", "_fl_club").withColumnRenamed("row_idx", "row_index")
    cond = (visits["club_url"] == m["_fl_club"]) & (visits["competition"] == m["comp"])
    out = visits.join(m, cond, "inner").withColumn("club", name_from_url("club_url"))
    extra = ["link_pos"] if with_visit else []
    return out.select(*LOG_COLUMNS, *extra)


def crawled_parts(pages: DataFrame) -> DataFrame:
    """Read pages with only those of their ``tables`` and ``anchors`` that a crawl looks at."""
    wanted = F.array(F.when(P.is_season_page(), first_table_with_class("tables", P.STANDINGS_CLASS)),
                     F.when(P.is_club_page(), first_table_with_text("tables", P.FIXTURES_CAPTION)),
                     F.when(P.is_shooting_page(), first_table_with_text("tables", P.SHOOTING_CAPTION)))
    links = anchors_where("anchors", lambda a: has_class(P.PREV_CLASS)(a) | href_contains(P.CLUB_LINK_MARK)(a)
                          | href_contains(P.SHOOTING_MARK)(a))
    return pages.withColumns({"tables": F.array_sort(F.array_compact(wanted)), "anchors": links})  # in document order


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def crawl_of(spark: SparkSession, tables_dir: str) -> Crawl:
    return Crawl(web_captures(spark, tables_dir), crawl_starts(spark, tables_dir))


def season_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each start's season pages, one hop per label, with their season label."""
    return crawl_of(spark, tables_dir).chain.select("start_id", "hop", "season", "url")


def match_log_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_of(spark, tables_dir).log()


def match_log_from_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl captured pages and write the match log; skipped visits are written beside it."""
    crawl = crawl_of(spark, tables_dir)
    out = work_path(spark, "match_log")
    crawl.log().write.mode("errorifexists").parquet(f"{out}/log")
    crawl.skipped_visits().write.mode("errorifexists").parquet(f"{out}/skipped")
    return spark.read.parquet(f"{out}/log").select(*LOG_COLUMNS)


def skipped_club_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club-page visits that yield no joined match rows, and why."""
    return crawl_of(spark, tables_dir).skipped_visits()


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages the crawl needs but cannot use, to be fetched again."""
    return crawl_of(spark, tables_dir).frontier()
