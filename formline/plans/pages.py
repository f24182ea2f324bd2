"""Reading captured pages: usable captures, extracted tables and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.codes import parse_date, parse_double, parse_long, parse_score
from formline.functions.names import absolute_url, name_from_url
from formline.operators import extract as X
from formline.operators.captures import failed_urls, usable_captures, usable_ids
from formline.operators.page_store import PageStore
from formline.sources.tables import web_captures

# URL shapes of the three kinds of page the crawl reads.
SEASON_MARK = "/en/comps/"
CLUB_MARK = "/en/squads/"
CLUB_SUFFIX = "-Stats"
SHOOTING_MARK = "/all_comps/shooting/"
# Captions that identify the wanted tables.
FIXTURES_CAPTION = "Scores & Fixtures"
SHOOTING_CAPTION = "Shooting"
# Season-page table positions: standings, standard stats, shooting, opponent shooting.
PROFILE_POSITIONS = [1, 2, 8, 9]
# Link filters: club links in the standings table, the shooting-log link, the previous season.
STANDINGS_CLASS = "stats_table"
CLUB_LINK_MARK = "/squads/"
PREV_CLASS = "prev"


def is_season_page(url: str = "url") -> Column:
    return F.col(url).contains(SEASON_MARK)


def is_club_page(url: str = "url") -> Column:
    return F.col(url).contains(CLUB_MARK) & F.col(url).endswith(CLUB_SUFFIX)


def is_shooting_page(url: str = "url") -> Column:
    return F.col(url).contains(SHOOTING_MARK)


def usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_captures(web_captures(spark, tables_dir))


def usable_captures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful capture of every URL."""
    return usable(spark, tables_dir)


def failed_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs never captured successfully, with fetch count and last status."""
    return failed_urls(web_captures(spark, tables_dir))


# --- typed tables -------------------------------------------------------------

def fixtures_rows(parsed_club_pages: DataFrame) -> DataFrame:
    """Typed rows of each club page's first Scores & Fixtures table."""
    rows = X.table_rows(parsed_club_pages,
                        X.first_table_with_text("tables", FIXTURES_CAPTION), ["url"])
    lab, cells = F.col("labels"), F.col("cells")

    def c(label):
        return X.cell(lab, cells, label)
    return rows.select(
        "url", F.col("row_idx").cast("long").alias("row_idx"),
        parse_date(c("Date")).alias("match_date"),
        c("Comp").alias("comp"), c("Venue").alias("venue"), c("Result").alias("result"),
        parse_score(c("GF")).alias("gf"), parse_score(c("GA")).alias("ga"),
        c("Opponent").alias("opponent"),
        parse_double(c("xG")).alias("xg"), parse_double(c("xGA")).alias("xga"),
        parse_double(c("Poss")).alias("poss"))


def shooting_rows(parsed_shooting_pages: DataFrame) -> DataFrame:
    """Typed rows of each shooting log's first Shooting table, totals row included."""
    rows = X.table_rows(parsed_shooting_pages,
                        X.first_table_with_text("tables", SHOOTING_CAPTION), ["url"])
    lab, cells = F.col("labels"), F.col("cells")

    def c(label):
        return X.cell(lab, cells, label)
    return rows.select(
        "url", F.col("row_idx").cast("long").alias("row_idx"),
        parse_date(c("Date")).alias("match_date"),
        parse_long(c("Sh")).alias("sh"), parse_long(c("SoT")).alias("sot"),
        parse_double(c("SoT%")).alias("sot_pct"), parse_double(c("G/Sh")).alias("g_per_sh"),
        parse_double(c("G/SoT")).alias("g_per_sot"))


def season_table_rows(parsed_season_pages: DataFrame) -> DataFrame:
    """Rows of tables 1, 2, 8 and 9 of each season page as labels and cell text."""
    tables = parsed_season_pages.select(
        "url", F.explode(X.tables_at("tables", PROFILE_POSITIONS)).alias("_fl_t"))
    return tables.select(
        "url", F.col("_fl_t.table_idx").alias("table_idx"),
        F.posexplode("_fl_t.rows").alias("row_idx", "cells"),
        F.col("_fl_t.labels").alias("labels")
    ).select("url", "table_idx", F.col("row_idx").cast("int").alias("row_idx"), "labels", "cells")


def club_link_rows(parsed_season_pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Club links in each season page's standings table, in document order."""
    keep = keep or ["url"]
    standings = X.first_table_with_class("tables", STANDINGS_CLASS)
    pages = parsed_season_pages.select(*keep, "anchors", standings["table_idx"].alias("_fl_idx"))
    links = X.links_in_table("anchors", F.col("_fl_idx"), CLUB_LINK_MARK)
    return X.explode_links(pages, F.coalesce(links, F.array()), keep)


def shooting_link_rows(parsed_club_pages: DataFrame) -> DataFrame:
    """Each club page's first link to its shooting log (null when absent)."""
    href = X.first_href("anchors", X.href_contains(SHOOTING_MARK))
    return parsed_club_pages.select("url", href.alias("href"), absolute_url(href).alias("target"))


def prev_link_rows(parsed_pages: DataFrame) -> DataFrame:
    """Each page's first 'previous season' link, made absolute (absent rows dropped)."""
    href = X.first_href("anchors", X.has_class(PREV_CLASS))
    return (parsed_pages.select("url", absolute_url(href).alias("prev_url"))
            .where(F.col("prev_url").isNotNull()))


# Anchor tags of a page's source; comments, scripts and styles match as a whole.
_TAGS = (r"""(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"""
         r"""|<a(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
# Sources with any of these are left whole: markup that only the page reader can judge.
_UNUSUAL = (r"""(?i)<(?:!-->|!--->|!\[|(textarea|title|iframe|noembed|noframes|xmp|plaintext)\b[^>]*>[^<]*<(?!/\1))"""
            r"""|--!>|=\s*(?:"[^"<]*+<[^"]*"|'[^'<]*+<[^']*')""")
# Character references that can stand for a part of a mark.
_REFERENCES = ["&#", "&sol;", "&lowbar;", "&UnderBar;"]


def leading_tags(html: str = "html") -> Column:
    """The anchors of a page that can lead to a previous season or a shooting log, as source.

    A mark may be written in character references, so tags with any of these count too.
    """
    source = F.col(html)

    def marked(text: Column) -> Column:
        found = text.contains(PREV_CLASS) | text.contains(SHOOTING_MARK)
        for reference in _REFERENCES:
            found = found | text.contains(reference)
        return found

    tags = F.filter(F.regexp_extract_all(html, F.lit(_TAGS), F.lit(0)), lambda tag: tag.rlike(r"^<[aA]") & marked(tag))
    return F.when(~marked(source), "").when(source.rlike(_UNUSUAL), source).otherwise(F.array_join(tags, ""))


# --- jobs over pages alone ------------------------------------------------------

def _parsed(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    captures = web_captures(spark, tables_dir)
    return PageStore(captures if where is None else captures.where(where)).read()


def fixtures_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every club page's Scores & Fixtures table."""
    return fixtures_rows(_parsed(spark, tables_dir, is_club_page()))


def shooting_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every shooting log's Shooting table."""
    return shooting_rows(_parsed(spark, tables_dir, is_shooting_page()))


def season_tables_at_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables 1, 2, 8 and 9 of every season page as labelled rows of cell text."""
    return season_table_rows(_parsed(spark, tables_dir, is_season_page()))


def club_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club links of each season page's standings table, made absolute."""
    return club_link_rows(_parsed(spark, tables_dir, is_season_page()))


def shooting_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club page's first link to its shooting match log."""
    return shooting_link_rows(_parsed(spark, tables_dir, is_club_page()))


def links_containing_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of every usable page whose href contains '/squads/'."""
    parsed = _parsed(spark, tables_dir)
    links = X.anchors_where("anchors", X.href_contains(CLUB_LINK_MARK))
    out = parsed.select("url", F.posexplode(links).alias("pos", "_fl_a"))
    return out.select("url", F.col("pos").cast("int").alias("pos"), F.col("_fl_a.href").alias("href"))


def club_names_from_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked club's full name, derived from its page URL."""
    targets = club_links(spark, tables_dir).select("target").distinct()
    return targets.select("target", name_from_url("target").alias("club"))


def club_pages_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club link joined to the usable capture of the page it points to."""
    links = club_links(spark, tables_dir)
    pages = usable_ids(web_captures(spark, tables_dir)).withColumnRenamed("url", "_fl_url")
    return (links.join(pages, links["target"] == pages["_fl_url"], "inner")
            .select("url", "pos", "target", "capture_id", "captured_at"))


def shooting_pages_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club page's shooting link joined to the usable capture it points to."""
    links = shooting_links(spark, tables_dir).where(F.col("target").isNotNull())
    pages = usable_ids(web_captures(spark, tables_dir)).withColumnRenamed("url", "_fl_url")
    return (links.join(pages, links["target"] == pages["_fl_url"], "inner")
            .select("url", "target", "capture_id", "captured_at"))


def match_stats(fixtures: DataFrame, links: DataFrame, shots: DataFrame) -> DataFrame:
    """Fixture rows of each club page joined to its shooting log on the date.

    Inner join on (shooting page, match date) with null dates equal; a date
    repeated k and m times gives k x m rows.  No competition filter.
    """
    linked = fixtures.join(links.select(F.col("url").alias("_fl_club"), "target")
                           .where(F.col("target").isNotNull()),
                           fixtures["url"] == F.col("_fl_club"), "inner").drop("_fl_club")
    s = shots.select(F.col("url").alias("_fl_shoot_url"), F.col("row_idx").alias("shooting_row"),
                     F.col("match_date").alias("_fl_shoot_date"),
                     "sh", "sot", "sot_pct", "g_per_sh", "g_per_sot")
    cond = ((linked["target"] == s["_fl_shoot_url"])
            & linked["match_date"].eqNullSafe(s["_fl_shoot_date"]))
    return linked.join(s, cond, "inner").drop("_fl_shoot_url", "_fl_shoot_date", "target")


def match_stats_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club page's fixture rows joined to its shooting rows on the date."""
    parsed = _parsed(spark, tables_dir, is_club_page() | is_shooting_page())
    clubs = parsed.where(is_club_page())
    joined = match_stats(fixtures_rows(clubs), shooting_link_rows(clubs),
                         shooting_rows(parsed.where(is_shooting_page())))
    return joined.select("url", "row_idx", "shooting_row", "match_date", "comp",
                         "sh", "sot", "sot_pct", "g_per_sh", "g_per_sot")


# Reference SQL (DuckDB dialect).

# Latest successful capture per URL.
USABLE_CAPTURES_SQL = """SELECT url, capture_id, captured_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS r
  FROM web_captures WHERE http_status = 200 AND html IS NOT NULL) t
WHERE r = 1"""
# URLs never captured successfully.
FAILED_URLS_SQL = """SELECT url, count(*) AS fetches,
       arg_max(http_status, (captured_at, capture_id)) AS latest_status
FROM web_captures GROUP BY url
HAVING count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) = 0"""
