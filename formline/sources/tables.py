"""The input tables and their declared schemas.

Every table is read with an explicit ``StructType`` so that types never
depend on inference, and scans stay prunable: callers select the columns
they need and Catalyst pushes the projection and filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIXTURE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("comp", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("gf", T.LongType()),
    T.StructField("ga", T.LongType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("xg", T.DoubleType()),
    T.StructField("xga", T.DoubleType()),
    T.StructField("poss", T.DoubleType()),
    T.StructField("sh", T.LongType()),
    T.StructField("sot", T.LongType()),
    T.StructField("sot_pct", T.DoubleType()),
    T.StructField("g_per_sh", T.DoubleType()),
    T.StructField("g_per_sot", T.DoubleType()),
    T.StructField("season", T.StringType()),
    T.StructField("club", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

WEB_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

CRAWL_STARTS = T.StructType([
    T.StructField("start_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("competition", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("added_at", T.TimestampNTZType()),
])

UPCOMING_FIXTURES = T.StructType([
    T.StructField("fixture_id", T.LongType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("comp", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("club", T.StringType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "upcoming_fixtures": UPCOMING_FIXTURES,
    "fixture_log": FIXTURE_LOG,
    "name_aliases": NAME_ALIASES,
    "web_captures": WEB_CAPTURES,
    "crawl_starts": CRAWL_STARTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def fixture_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixture_log")


def upcoming_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upcoming_fixtures")


def name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_aliases")


def web_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_captures")


def crawl_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_starts")
