"""Rolling form, row numbering, the chronological split and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.functions.codes import venue_code, win_label
from formline.operators.encoding import attach_code, canonical_opponents, code_dictionary
from formline.operators.ordering import OrderCut, cut_by_date, date_then_id, with_positions
from formline.operators.rolling import (DEFAULT_BLOCK_ROWS, FORM_METRICS, missing_as_null,
                                        backfilled_values, rolling_means)
from formline.session import work_path
from formline.sources.tables import fixture_log, name_aliases

# Window length used by the feature table: the previous eight matches.
FORM_WINDOW = 8
# Share of rows, in date order, that train the model.
TRAIN_FRACTION = 0.9

ROLLED = [f"{m}_rolling" for m in FORM_METRICS]
LAGGED = [f"{m}_lagged" for m in FORM_METRICS]
PREDICTORS = ["venue", "opp_code", "club_code", *ROLLED]

FEATURE_COLUMNS = ["log_id", "row_index", "match_date", "venue", "result", "gf", "ga",
                   "opponent", "season", "opp_code", "club_code", *ROLLED, "club"]


def _form_input(log: DataFrame) -> DataFrame:
    return log.select("log_id", "club", "match_date", *FORM_METRICS)


def lagged_means_of(log: DataFrame, n: int = FORM_WINDOW,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean of each metric over the club's previous ``n`` rows, no filling."""
    rows = rolling_means(_form_input(log), "club", date_then_id("match_date", "log_id"),
                         FORM_METRICS, n, rolled_suffix=None, block_rows=block_rows)
    return rows.select("log_id", "club", "match_date", *LAGGED)


def rolling_form_of(log: DataFrame, n: int = FORM_WINDOW,
                    block_rows: int = DEFAULT_BLOCK_ROWS, keep_lagged: bool = False) -> DataFrame:
    """Lagged means back-filled from the club's later rows."""
    rows = rolling_means(_form_input(log), "club", date_then_id("match_date", "log_id"),
                         FORM_METRICS, n, block_rows=block_rows)
    extra = LAGGED if keep_lagged else []
    return rows.select("log_id", "club", "match_date", *ROLLED, *extra)


def no_warmup_of(log: DataFrame, n: int = FORM_WINDOW,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Only rows whose eight lagged means all exist, renamed to *_rolling."""
    lagged = lagged_means_of(log, n, block_rows)
    complete = F.lit(True)
    for c in LAGGED:
        complete = complete & F.col(c).isNotNull()
    return lagged.where(complete).select(
        "log_id", "club", "match_date",
        *[F.col(f"{m}_lagged").alias(f"{m}_rolling") for m in FORM_METRICS])


def lagged_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of the eight form metrics over each club's previous eight matches."""
    return lagged_means_of(fixture_log(spark, tables_dir))


def backfilled_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missing metric value filled with the club's next available value."""
    rows = backfilled_values(_form_input(fixture_log(spark, tables_dir)), "club",
                             date_then_id("match_date", "log_id"), FORM_METRICS)
    return rows.select("log_id", *[f"{m}_filled" for m in FORM_METRICS])


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club's form going into each match over its previous eight matches."""
    return rolling_form_of(fixture_log(spark, tables_dir), FORM_WINDOW)


def rolling_form_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling form over the previous ten matches."""
    return rolling_form_of(fixture_log(spark, tables_dir), 10)


def rolling_form_no_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free form: warm-up rows without all eight earlier means are dropped."""
    return no_warmup_of(fixture_log(spark, tables_dir))


def warmup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose form was back-filled from later matches, naming those metrics."""
    rows = rolling_form_of(fixture_log(spark, tables_dir), FORM_WINDOW, keep_lagged=True)
    filled = F.array_compact(F.array(*[
        F.when(F.col(f"{m}_lagged").isNull() & F.col(f"{m}_rolling").isNotNull(), F.lit(m))
        for m in FORM_METRICS]))
    return (rows.withColumn("filled", filled).where(F.size("filled") > 0)
            .select("log_id", "club", "match_date", "filled"))


def row_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based numbering by club, then date (undated last), then log_id."""
    log = fixture_log(spark, tables_dir).select("log_id", "club", "match_date")
    order = [F.col("club").asc_nulls_last(), *date_then_id("match_date", "log_id")]
    numbered, _ = with_positions(log, order, "row_index")
    return numbered.select("log_id", "row_index")


def time_ordered(df: DataFrame, id_col: str = "log_id") -> tuple[DataFrame, int]:
    """Rows with ``pos``: their place in global date order, and the row count."""
    return with_positions(df, date_then_id("match_date", id_col), "pos")


def time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row's 0-based position in global date order."""
    log = fixture_log(spark, tables_dir).select("log_id", "match_date")
    ordered, _ = time_ordered(log)
    return ordered.select("log_id", "match_date", "pos")


def split_sides(df: DataFrame, fraction: float = TRAIN_FRACTION, id_col: str = "log_id",
                keys: DataFrame | None = None) -> tuple[DataFrame, OrderCut]:
    """Rows tagged 'train' (the first floor(N * fraction) in date order) or 'test', and the cut.

    ``keys`` may give the same rows' dates and ids from a cheaper source.
    """
    cut = cut_by_date(df if keys is None else keys, fraction, "match_date", id_col)
    side = F.when(cut.is_before("match_date", id_col), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("side", side), cut


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's side of the 90/10 split by position in date order."""
    log = fixture_log(spark, tables_dir).select("log_id", "match_date")
    return split_sides(log)[0].select("log_id", "side")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts on both sides of the split and the first test date."""
    _, cut = split_sides(fixture_log(spark, tables_dir).select("log_id", "match_date"))
    return spark.createDataFrame([(cut.total, cut.before, cut.total - cut.before, cut.date)],
                                 "rows bigint, train_rows bigint, test_rows bigint, first_test_date date")


def approx_split_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 90th-percentile match date, found without a global sort."""
    log = fixture_log(spark, tables_dir).select("match_date").where(F.col("match_date").isNotNull())
    return log.agg(F.percentile_approx("match_date", TRAIN_FRACTION, 100_000).alias("split_date"))


def build_features(log: DataFrame, aliases: DataFrame, n: int = FORM_WINDOW,
                   id_col: str = "log_id", tiebreak: list | None = None,
                   block_rows: int = DEFAULT_BLOCK_ROWS,
                   warmup: str = "backfill") -> tuple[DataFrame, DataFrame]:
    """Clean a match log into model features and its code dictionary.

    Opponents become canonical names; venue and result become 0/1 codes;
    opponent and club get dense codes from one shared dictionary; the eight
    form metrics become means of the previous ``n`` rows per club; with
    ``warmup="backfill"`` missing means are back-filled from later rows,
    with ``warmup="drop"`` rows lacking any of the eight means are dropped
    (no value then comes from the row's own or a later match).
    ``row_index`` numbers rows by club, then date, then ``tiebreak``
    (default: the id column).  Codes are computed over the whole log.
    """
    if warmup not in ("backfill", "drop"):
        raise ValueError("warmup must be 'backfill' or 'drop'")
    tiebreak = tiebreak or [F.col(id_col).asc()]
    order = [F.col("match_date").asc_nulls_last(), *tiebreak]
    canonical = canonical_opponents(log, aliases)
    dictionary = code_dictionary(canonical, "opponent")
    if warmup == "backfill":
        rolled = rolling_means(canonical, "club", order, FORM_METRICS, n,
                               pos_col="row_index", block_rows=block_rows)
    else:
        rolled = rolling_means(canonical, "club", order, FORM_METRICS, n, rolled_suffix=None,
                               pos_col="row_index", block_rows=block_rows)
        complete = F.lit(True)
        for c in LAGGED:
            complete = complete & F.col(c).isNotNull()
        rolled = rolled.where(complete).withColumns(
            {f"{m}_rolling": F.col(f"{m}_lagged") for m in FORM_METRICS})
    coded = attach_code(rolled, dictionary, "opponent", "opp_code", missing=-1)
    coded = attach_code(coded, dictionary, "club", "club_code")
    features = coded.withColumns({"venue": venue_code("venue"), "result": win_label("result")})
    return features, dictionary


def feature_table_of(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    log = fixture_log(spark, tables_dir).select(
        "log_id", "match_date", "venue", "result", "gf", "ga", "opponent", "season", "club",
        *[m for m in FORM_METRICS if m not in ("gf", "ga")])
    features, dictionary = build_features(log, name_aliases(spark, tables_dir))
    return features.select(*FEATURE_COLUMNS), dictionary


def write_features(features: DataFrame, dictionary: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the feature table and, beside it, the code dictionary (Parquet)."""
    feature_path, dictionary_path = f"{out_dir}/features", f"{out_dir}/code_dictionary"
    features.write.mode("errorifexists").parquet(feature_path)
    dictionary.write.mode("errorifexists").parquet(dictionary_path)
    return feature_path, dictionary_path


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table with its code dictionary and return the written rows."""
    features, dictionary = feature_table_of(spark, tables_dir)
    feature_path, _ = write_features(features, dictionary, work_path(spark, "feature_table"))
    return spark.read.parquet(feature_path).select(*FEATURE_COLUMNS)


def _rule_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = feature_table_of(spark, tables_dir)
    sides, _ = split_sides(features, keys=fixture_log(spark, tables_dir))
    predicted = F.when(F.col("gf_rolling").isNotNull() & F.col("ga_rolling").isNotNull()
                       & (F.col("gf_rolling") > F.col("ga_rolling")), 1).otherwise(0)
    return (sides.where((F.col("side") == "test") & F.col("result").isNotNull())
            .withColumn("prediction", predicted))


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side accuracy of 'win when recent goals for exceed goals against'."""
    rows = _rule_test_rows(spark, tables_dir)
    return rows.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg((F.col("prediction") == F.col("result")).cast("double")).alias("accuracy"))


def rule_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side precision for wins of the same fixed rule (0 when none predicted)."""
    rows = _rule_test_rows(spark, tables_dir)
    out = rows.agg(F.count_if(F.col("prediction") == 1).alias("predicted_wins"),
                   F.count_if((F.col("prediction") == 1) & (F.col("result") == 1)).alias("true_wins"))
    return out.withColumn("precision", F.coalesce(
        F.try_divide(F.col("true_wins").cast("double"), F.col("predicted_wins")), F.lit(0.0)))


def format_metric(col) -> F.Column:
    """A score as text with four decimals, for display."""
    return F.when(col.isNotNull(), F.format_string("%.4f", col))


def formatted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule's accuracy and precision rendered with four decimals."""
    rows = _rule_test_rows(spark, tables_dir)
    scores = rows.agg(
        F.avg((F.col("prediction") == F.col("result")).cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(
            F.count_if((F.col("prediction") == 1) & (F.col("result") == 1)).cast("double"),
            F.count_if(F.col("prediction") == 1)), F.lit(0.0)).alias("precision"))
    return scores.select(format_metric(F.col("accuracy")).alias("accuracy_text"),
                         format_metric(F.col("precision")).alias("precision_text"))


def _metric_sql(m: str) -> str:
    return f"CASE WHEN isnan(CAST({m} AS DOUBLE)) THEN NULL ELSE CAST({m} AS DOUBLE) END"


def _lagged_select_sql(n: int) -> str:
    frame = (f"OVER (PARTITION BY club ORDER BY match_date ASC NULLS LAST, log_id "
             f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)")
    return ",\n       ".join(f"avg({_metric_sql(m)}) {frame} AS {m}_lagged" for m in FORM_METRICS)


def _rolling_sql(n: int) -> str:
    later = ("OVER (PARTITION BY club ORDER BY match_date ASC NULLS LAST, log_id "
             "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    rolled = ",\n       ".join(
        f"first_value({m}_lagged IGNORE NULLS) {later} AS {m}_rolling" for m in FORM_METRICS)
    return (f"WITH l AS (SELECT log_id, club, match_date,\n       {_lagged_select_sql(n)}\n"
            f"  FROM fixture_log)\nSELECT log_id, club, match_date,\n       {rolled}\nFROM l")


# Lagged means of the eight form metrics over the previous eight rows, in DuckDB SQL.
LAGGED_MEANS_SQL = (f"SELECT log_id, club, match_date,\n       {_lagged_select_sql(FORM_WINDOW)}\n"
                    "FROM fixture_log")
# Rolling form (lagged means back-filled from later rows) over eight and ten rows.
ROLLING_FORM_SQL = _rolling_sql(FORM_WINDOW)
ROLLING_FORM_TEN_SQL = _rolling_sql(10)
# Leak-free form: rows whose eight lagged means all exist.
ROLLING_FORM_NO_WARMUP_SQL = (
    f"WITH l AS ({LAGGED_MEANS_SQL})\nSELECT log_id, club, match_date, "
    + ", ".join(f"{m}_lagged AS {m}_rolling" for m in FORM_METRICS)
    + "\nFROM l WHERE " + " AND ".join(f"{m}_lagged IS NOT NULL" for m in FORM_METRICS))
# Raw metric values back-filled from the club's next non-missing value.
BACKFILLED_METRICS_SQL = (
    "SELECT log_id, " + ", ".join(
        f"first_value({_metric_sql(m)} IGNORE NULLS) OVER (PARTITION BY club ORDER BY match_date "
        f"ASC NULLS LAST, log_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {m}_filled"
        for m in FORM_METRICS) + "\nFROM fixture_log")
# Dense numbering by club, date (undated last) and log_id.
ROW_NUMBERING_SQL = """SELECT log_id,
       row_number() OVER (ORDER BY club, match_date ASC NULLS LAST, log_id) - 1 AS row_index
FROM fixture_log"""
# Global date order.
TIME_ORDER_SQL = """SELECT log_id, match_date,
       row_number() OVER (ORDER BY match_date ASC NULLS LAST, log_id) - 1 AS pos
FROM fixture_log"""
# The 90/10 split by position in date order.
CHRONOLOGICAL_SPLIT_SQL = """WITH o AS (
  SELECT log_id, row_number() OVER (ORDER BY match_date ASC NULLS LAST, log_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM fixture_log)
SELECT log_id, CASE WHEN pos < floor(n * 0.9) THEN 'train' ELSE 'test' END AS side FROM o"""
# Split sizes and the first test date.
SPLIT_SIZES_SQL = """WITH o AS (
  SELECT match_date, row_number() OVER (ORDER BY match_date ASC NULLS LAST, log_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM fixture_log)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(floor(count(*) * 0.9) AS BIGINT) AS train_rows,
       CAST(count(*) - floor(count(*) * 0.9) AS BIGINT) AS test_rows,
       max(CASE WHEN pos = floor(n * 0.9) THEN match_date END) AS first_test_date
FROM o"""
# The feature table: canonical opponents, codes, labels, back-filled form, row index.
FEATURE_TABLE_SQL = """WITH c AS (
  SELECT f.*, coalesce(a.canonical, f.opponent) AS canon
  FROM fixture_log f LEFT JOIN name_aliases a ON f.opponent = a.alias),
d AS (
  SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT canon AS value FROM c WHERE canon IS NOT NULL) v),
r AS (""" + _rolling_sql(FORM_WINDOW) + """)
SELECT c.log_id,
       row_number() OVER (ORDER BY c.club, c.match_date ASC NULLS LAST, c.log_id) - 1 AS row_index,
       c.match_date,
       CAST(CASE c.venue WHEN 'Home' THEN 0 WHEN 'Away' THEN 1 END AS INTEGER) AS venue,
       CAST(CASE WHEN c.result = 'W' THEN 1 WHEN c.result IN ('D', 'L') THEN 0 END AS INTEGER) AS result,
       c.gf, c.ga, c.canon AS opponent, c.season,
       CAST(CASE WHEN c.canon IS NULL THEN -1 ELSE od.code END AS INTEGER) AS opp_code,
       CAST(cd.code AS INTEGER) AS club_code,
       """ + ", ".join(f"r.{m}_rolling" for m in FORM_METRICS) + """,
       c.club
FROM c JOIN r ON c.log_id = r.log_id
LEFT JOIN d od ON c.canon = od.value
LEFT JOIN d cd ON c.club = cd.value"""
_RULE_ROWS_SQL = """WITH t AS (""" + "SELECT * FROM (" + "{features}" + """) x),
o AS (SELECT *, row_number() OVER (ORDER BY match_date ASC NULLS LAST, log_id) - 1 AS pos,
             count(*) OVER () AS n FROM t),
k AS (SELECT *, CASE WHEN gf_rolling IS NOT NULL AND ga_rolling IS NOT NULL
                      AND gf_rolling > ga_rolling THEN 1 ELSE 0 END AS prediction
      FROM o WHERE pos >= floor(n * 0.9) AND result IS NOT NULL)"""
# Accuracy of the fixed rule 'win when recent goals for exceed goals against' on test rows.
RULE_ACCURACY_SQL = (_RULE_ROWS_SQL.replace("{features}", FEATURE_TABLE_SQL)
                     + "\nSELECT count(*) AS test_rows, avg(CASE WHEN prediction = result THEN 1.0 ELSE 0.0 END)"
                       " AS accuracy FROM k")
# Precision for wins of the same rule (0 when no win is predicted).
RULE_PRECISION_SQL = (_RULE_ROWS_SQL.replace("{features}", FEATURE_TABLE_SQL)
                      + "\nSELECT count(*) FILTER (WHERE prediction = 1) AS predicted_wins,"
                        " count(*) FILTER (WHERE prediction = 1 AND result = 1) AS true_wins,"
                        " coalesce(CAST(count(*) FILTER (WHERE prediction = 1 AND result = 1) AS DOUBLE)"
                        " / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0.0) AS precision FROM k")


def current_form_of(log: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Each club's form going into its next match: means of the eight metrics
    over its latest ``n`` dated and played matches (missing values take a slot
    but are left out of the mean).

    A match that was captured again counts once, by its latest row.  That
    leaves a row per club and day at most, however often a club was captured.
    """
    played = log.where("match_date IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL")
    matches = played.groupBy("club", "match_date").agg(F.max_by(
        F.struct(*[missing_as_null(m).alias(m) for m in FORM_METRICS]),
        F.struct("captured_at", "log_id")).alias("metrics"))
    latest = Window.partitionBy("club").orderBy(F.col("match_date").desc())
    recent = matches.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= n)
    return recent.groupBy("club").agg(
        F.count(F.lit(1)).alias("matches"), F.max("match_date").alias("last_match_date"),
        *[F.avg(f"metrics.{m}").alias(f"{m}_form") for m in FORM_METRICS])


def club_current_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club's form over its last eight matches, for predicting its next one."""
    return current_form_of(fixture_log(spark, tables_dir))


# Each club's means over its latest eight matches (the form going into its next match).
CLUB_CURRENT_FORM_SQL = """WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY club, match_date
                               ORDER BY captured_at DESC NULLS LAST, log_id DESC) AS copy
  FROM fixture_log WHERE match_date IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY club ORDER BY match_date DESC) AS back FROM m WHERE copy = 1)
SELECT club, count(*) AS matches, max(match_date) AS last_match_date,
       """ + ",\n       ".join(f"avg({_metric_sql(m)}) AS {m}_form" for m in FORM_METRICS) + """
FROM r WHERE back <= 8 GROUP BY club"""


def form_by_season_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling form with the window restarted at each season of a club."""
    log = fixture_log(spark, tables_dir).select(
        "log_id", F.struct("club", "season").alias("club_season"), "match_date", *FORM_METRICS)
    rows = rolling_means(log, "club_season", date_then_id("match_date", "log_id"), FORM_METRICS, FORM_WINDOW)
    return rows.select("log_id", "club_season.club", "club_season.season", "match_date", *ROLLED)


# Rolling form over eight matches of the same club and season.
FORM_BY_SEASON_WINDOW_SQL = ROLLING_FORM_SQL.replace("PARTITION BY club", "PARTITION BY club, season").replace(
    "log_id, club, match_date", "log_id, club, season, match_date")
