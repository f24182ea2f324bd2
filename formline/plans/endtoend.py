"""From captured pages to features and holdout scores in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.operators.ordering import materialize
from formline.plans.crawl import Crawl, crawl_of
from formline.plans.form import FEATURE_COLUMNS, PREDICTORS, build_features
from formline.plans.modeling import Holdout, compare_predictors
from formline.plans.pages import season_table_rows
from formline.plans.profile import PROFILE_COLUMNS, profiles
from formline.session import work_path
from formline.sources.tables import name_aliases

CAPTURE_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "log_id"]
# A club's figures on the page of the season before.
LAST_SEASON = ["season_poss", *(c for c in PROFILE_COLUMNS if c not in ("url", "squad", "poss"))]


def crawled_features(crawl: Crawl, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of the crawled match log, each with its ``start_id`` and ``hop``, and the code dictionary.

    The crawled log has no row id: rows of one club and date are ordered by
    club page, fixture row, shooting row and then by visit, which only
    orders rows that are otherwise identical.
    """
    log = crawl.log(with_visit=True).withColumnRenamed("row_index", "_fl_row")
    tiebreak = [F.col(c).asc() for c in
                ("club_url", "_fl_row", "shooting_row", "start_id", "hop", "link_pos")]
    features, dictionary = build_features(log, aliases, tiebreak=tiebreak)
    return features.select("start_id", "hop", *CAPTURE_FEATURE_COLUMNS), dictionary


def features_from_captures_of(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Crawl, extract and join the match log, then clean and roll it."""
    features, dictionary = crawled_features(crawl_of(spark, tables_dir), name_aliases(spark, tables_dir))
    return features.drop("start_id", "hop"), dictionary


def features_from_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to the feature table in one job; writes the table and returns it."""
    features, dictionary = features_from_captures_of(spark, tables_dir)
    out = work_path(spark, "features_from_captures")
    features.write.mode("errorifexists").parquet(f"{out}/features")
    dictionary.write.mode("errorifexists").parquet(f"{out}/code_dictionary")
    return spark.read.parquet(f"{out}/features").select(*CAPTURE_FEATURE_COLUMNS)


def features_with_profiles(crawl: Crawl, aliases: DataFrame) -> DataFrame:
    """Feature rows with their club's profile on the page that the crawl started from.

    A club without a profile keeps its rows, with nulls; one with several has its rows
    once for each.
    """
    features, _ = crawled_features(crawl, aliases)
    starts = crawl.starts.select(F.col("start_id").alias("_fl_start"), "url")
    pages = crawl.season_pages.join(starts.select("url").distinct(), "url", "left_semi")
    page_rows = materialize(season_table_rows(pages), "season_rows")  # joined four times
    current = profiles(page_rows).join(starts, "url").drop("url")
    same_club = (F.col("start_id") == F.col("_fl_start")) & (F.col("club") == F.col("squad"))
    return features.drop("hop").join(current, same_club, "left").drop("_fl_start", "squad")


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent form and current season statistics of each club, side by side."""
    return features_with_profiles(crawl_of(spark, tables_dir), name_aliases(spark, tables_dir))


def features_with_last_season(crawl: Crawl, aliases: DataFrame) -> DataFrame:
    """Feature rows with their club's profile of the season before, for all that have one.

    That profile is on the page one hop further from the same start.  ``row_id`` numbers the
    rows uniquely in the order of ``row_index``, also where a club has several profiles.
    """
    features, _ = crawled_features(crawl, aliases)
    before = crawl.chain.where("hop > 0").select(
        F.col("start_id").alias("_fl_start"), (F.col("hop") - 1).alias("_fl_hop"), "url")
    page_rows = materialize(season_table_rows(crawl.season_pages), "season_rows")  # joined four times
    known = profiles(page_rows).withColumnRenamed("poss", "season_poss").join(before, "url")
    same_club = ((F.col("start_id") == F.col("_fl_start")) & (F.col("hop") == F.col("_fl_hop"))
                 & (F.col("club") == F.col("squad")))
    joined = features.join(known, same_club).drop("_fl_start", "_fl_hop", "squad", "url")
    # A page has far fewer than a million rows for one club.
    copy = F.row_number().over(Window.partitionBy("row_index").orderBy(*LAST_SEASON))
    return materialize(joined.withColumn("row_id", F.col("row_index") * 1_000_000 + copy), "last_season")


def profile_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether season statistics help: the forest's scores with and without last season's profile."""
    rows = features_with_last_season(crawl_of(spark, tables_dir), name_aliases(spark, tables_dir))
    return compare_predictors(rows, {"form": PREDICTORS, "form_and_profile": [*PREDICTORS, *LAST_SEASON]}, "row_id")


def holdout_from_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to holdout accuracy and precision of the win forest."""
    features, dictionary = features_from_captures_of(spark, tables_dir)
    return Holdout(features, dictionary, id_col="row_index").report()
