"""Season profile: one row per club and season page from four of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.codes import parse_double, parse_long
from formline.functions.names import strip_marker
from formline.operators.extract import cell
from formline.operators.ordering import materialize
from formline.operators.page_store import PageStore
from formline.plans.pages import is_season_page, season_table_rows
from formline.session import work_path
from formline.sources.tables import crawl_starts, web_captures

# Table positions on a season page.
STANDINGS, STANDARD, SHOOTING, AGAINST = 1, 2, 8, 9
# Prefix of squad names in the opponent-shooting table.
AGAINST_MARK = "vs "

PROFILE_COLUMNS = ["url", "squad", "poss", "gls", "gls_per_90", "g_plus_a", "prgp", "rk",
                   "sot", "sot_per_90", "g_per_sot", "vs_gls", "vs_sot", "vs_g_per_sot"]


def _c(label: str, occurrence: int = 0):
    return cell(F.col("labels"), F.col("cells"), label, occurrence)


def standard_stats(rows: DataFrame) -> DataFrame:
    """Table 2 by label; the second 'Gls' is the per-90 rate."""
    return rows.where(F.col("table_idx") == STANDARD).select(
        "url", "row_idx", _c("Squad").alias("squad"), parse_double(_c("Poss")).alias("poss"),
        parse_long(_c("Gls")).alias("gls"), parse_double(_c("Gls", 1)).alias("gls_per_90"),
        parse_long(_c("G+A")).alias("g_plus_a"), parse_long(_c("PrgP")).alias("prgp"))


def standings(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("table_idx") == STANDINGS).select(
        "url", "row_idx", _c("Squad").alias("squad"), parse_long(_c("Rk")).alias("rk"))


def squad_shooting(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("table_idx") == SHOOTING).select(
        "url", "row_idx", _c("Squad").alias("squad"), parse_long(_c("SoT")).alias("sot"),
        parse_double(_c("SoT/90")).alias("sot_per_90"), parse_double(_c("G/SoT")).alias("g_per_sot"))


def opponent_shooting(rows: DataFrame) -> DataFrame:
    """Table 9 with every 'vs ' removed from squad names so they join."""
    return rows.where(F.col("table_idx") == AGAINST).select(
        "url", "row_idx", strip_marker(_c("Squad"), AGAINST_MARK).alias("squad"),
        parse_long(_c("Gls")).alias("vs_gls"), parse_long(_c("SoT")).alias("vs_sot"),
        parse_double(_c("G/SoT")).alias("vs_g_per_sot"))


def profiles(rows: DataFrame) -> DataFrame:
    """Inner join of the four tables on (page, squad)."""
    keys = ["url", "squad"]
    out = standard_stats(rows).drop("row_idx")
    for part in (standings(rows), squad_shooting(rows), opponent_shooting(rows)):
        out = out.join(part.drop("row_idx"), keys, "inner")
    return out.select(*PROFILE_COLUMNS)


def dropped_squads(rows: DataFrame) -> DataFrame:
    """(page, squad) pairs present in some but not all four tables."""
    parts = [standard_stats(rows).select("url", "squad", F.lit(STANDARD).alias("t")),
             standings(rows).select("url", "squad", F.lit(STANDINGS).alias("t")),
             squad_shooting(rows).select("url", "squad", F.lit(SHOOTING).alias("t")),
             opponent_shooting(rows).select("url", "squad", F.lit(AGAINST).alias("t"))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    grouped = (union.where(F.col("squad").isNotNull()).groupBy("url", "squad")
               .agg(F.sort_array(F.collect_set("t")).alias("tables")))
    return grouped.where(F.size("tables") < 4).select(
        "url", "squad", F.col("tables").cast("array<int>").alias("tables"))


def _season_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_table_rows(PageStore(web_captures(spark, tables_dir).where(is_season_page())).read())


def standard_stats_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season page's standard table, total and per-90 goals told apart."""
    return standard_stats(_season_rows(spark, tables_dir))


def opponent_shooting_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season page's opponent-shooting table with squads stripped of 'vs '."""
    return opponent_shooting(_season_rows(spark, tables_dir))


def season_profile_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles(materialize(_season_rows(spark, tables_dir), "season_rows"))  # read once, joined four times


def season_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile of every captured season page and return the written rows."""
    path = work_path(spark, "season_profile")
    season_profile_of(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def season_profile_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the season pages that crawls start from, with the start id."""
    starts = crawl_starts(spark, tables_dir).select("start_id", F.col("url").alias("_fl_url"))
    prof = season_profile_of(spark, tables_dir)
    return (prof.join(starts, prof["url"] == starts["_fl_url"], "inner")
            .select("start_id", *PROFILE_COLUMNS))


def profile_dropped_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squads the profile's inner joins lose, with the tables that hold them."""
    return dropped_squads(materialize(_season_rows(spark, tables_dir), "season_rows"))
