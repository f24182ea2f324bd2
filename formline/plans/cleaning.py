"""Cleaning the match log: canonical names, encodings, codes and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.codes import venue_code, win_label
from formline.operators.encoding import attach_code, canonical_opponents, code_dictionary
from formline.sources.tables import fixture_log, name_aliases


def canonical_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixture log with opponents replaced by canonical club names."""
    return canonical_opponents(fixture_log(spark, tables_dir), name_aliases(spark, tables_dir))


def dictionary_of(canonical: DataFrame) -> DataFrame:
    """Code dictionary over the canonical opponent names of a log."""
    return code_dictionary(canonical, "opponent")


def canonical_opponents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id and the opponent with short names replaced by full club names."""
    log = fixture_log(spark, tables_dir).select("log_id", "opponent")
    return canonical_opponents(log, name_aliases(spark, tables_dir)).select("log_id", "opponent")


def venue_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue as a number: 'Home' 0, 'Away' 1, anything else null."""
    return fixture_log(spark, tables_dir).select("log_id", venue_code("venue").alias("venue_code"))


def win_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary win label: 'W' 1, 'D' or 'L' 0, anything else null."""
    return fixture_log(spark, tables_dir).select("log_id", win_label("result").alias("win"))


def code_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense codes of the distinct canonical opponent names, in sorted order."""
    canonical = canonical_opponents_job(spark, tables_dir)
    return dictionary_of(canonical)


def opponent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id and the code of the row's canonical opponent (-1 when missing)."""
    canonical = canonical_opponents_job(spark, tables_dir)
    coded = attach_code(canonical, dictionary_of(canonical), "opponent", "opp_code", missing=-1)
    return coded.select("log_id", "opp_code")


def club_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id and the code the row's club has as a canonical opponent (null if none)."""
    dictionary = dictionary_of(canonical_opponents_job(spark, tables_dir))
    clubs = fixture_log(spark, tables_dir).select("log_id", "club")
    return attach_code(clubs, dictionary, "club", "club_code").select("log_id", "club_code")


def clubs_without_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs that never occur as a canonical opponent, with their row counts.

    Such a club gets no club code, which usually means an alias is missing.
    """
    dictionary = dictionary_of(canonical_opponents_job(spark, tables_dir))
    per_club = fixture_log(spark, tables_dir).groupBy("club").agg(F.count(F.lit(1)).alias("rows"))
    return per_club.join(dictionary, per_club["club"].eqNullSafe(dictionary["value"]), "left_anti")


def unknown_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical opponent names that equal no club name, with their row counts."""
    canonical = canonical_opponents_job(spark, tables_dir)
    per_name = (canonical.where(F.col("opponent").isNotNull())
                .groupBy("opponent").agg(F.count(F.lit(1)).alias("rows")))
    clubs = fixture_log(spark, tables_dir).select(F.col("club").alias("_fl_club")).distinct()
    return per_name.join(clubs, per_name["opponent"] == clubs["_fl_club"], "left_anti")


def invalid_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose venue or result cannot be encoded, naming the failing columns."""
    log = fixture_log(spark, tables_dir).select("log_id", "venue", "result")
    bad = F.array_compact(F.array(
        F.when(venue_code("venue").isNull(), F.lit("venue")),
        F.when(win_label("result").isNull(), F.lit("result"))))
    return log.withColumn("bad", bad).where(F.size("bad") > 0)


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of log rows equal in every column but log_id and captured_at.

    Grouping treats null as equal to null and NaN as equal to NaN; partial
    aggregation keeps a group that holds many copies from landing whole on
    one task.
    """
    log = fixture_log(spark, tables_dir)
    keys = [c for c in log.columns if c not in ("log_id", "captured_at")]
    groups = (log.groupBy(*keys)
              .agg(F.min("log_id").alias("first_log_id"), F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= 2))
    return groups.select("first_log_id", "rows", "club", "season", "match_date", "opponent")


HLL_RSD = 0.0065


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct canonical opponents and clubs.

    rsd 0.0065 gives 2^15 registers (standard error about 0.61%), so a 2%
    error bound is more than three standard errors wide.
    """
    canonical = canonical_log(spark, tables_dir)
    return canonical.agg(
        F.approx_count_distinct("opponent", rsd=HLL_RSD).cast("long").alias("opponents"),
        F.approx_count_distinct("club", rsd=HLL_RSD).cast("long").alias("clubs"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

# Opponents with whole-value aliases replaced.
CANONICAL_OPPONENTS_SQL = """SELECT f.log_id, coalesce(a.canonical, f.opponent) AS opponent
FROM fixture_log f LEFT JOIN name_aliases a ON f.opponent = a.alias"""
# Venue codes.
VENUE_CODES_SQL = """SELECT log_id,
       CAST(CASE venue WHEN 'Home' THEN 0 WHEN 'Away' THEN 1 END AS INTEGER) AS venue_code
FROM fixture_log"""
# Win labels.
WIN_LABELS_SQL = """SELECT log_id,
       CAST(CASE WHEN result = 'W' THEN 1 WHEN result IN ('D', 'L') THEN 0 END AS INTEGER) AS win
FROM fixture_log"""
# Dense codes of canonical opponent names in byte order.
CODE_DICTIONARY_SQL = f"""SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT opponent AS value FROM ({CANONICAL_OPPONENTS_SQL}) c
      WHERE opponent IS NOT NULL) d"""
# Opponent codes (-1 for a missing opponent).
OPPONENT_CODES_SQL = f"""SELECT c.log_id, CAST(CASE WHEN c.opponent IS NULL THEN -1 ELSE d.code END AS INTEGER) AS opp_code
FROM ({CANONICAL_OPPONENTS_SQL}) c LEFT JOIN ({CODE_DICTIONARY_SQL}) d ON c.opponent = d.value"""
# Club codes from the same dictionary.
CLUB_CODES_SQL = f"""SELECT f.log_id, CAST(d.code AS INTEGER) AS club_code
FROM fixture_log f LEFT JOIN ({CODE_DICTIONARY_SQL}) d ON f.club = d.value"""
# Clubs without a code.
CLUBS_WITHOUT_CODE_SQL = f"""SELECT club, count(*) AS rows FROM fixture_log
WHERE club NOT IN (SELECT value FROM ({CODE_DICTIONARY_SQL}) d)
GROUP BY club"""
# Canonical opponents that are no club.
UNKNOWN_OPPONENTS_SQL = f"""SELECT opponent, count(*) AS rows FROM ({CANONICAL_OPPONENTS_SQL}) c
WHERE opponent IS NOT NULL AND opponent NOT IN (SELECT club FROM fixture_log)
GROUP BY opponent"""
# Rows whose venue or result cannot be encoded.
INVALID_CODE_VALUES_SQL = """SELECT log_id, venue, result,
       list_filter([CASE WHEN venue IS NULL OR venue NOT IN ('Home', 'Away') THEN 'venue' END,
                    CASE WHEN result IS NULL OR result NOT IN ('W', 'D', 'L') THEN 'result' END],
                   lambda x: x IS NOT NULL) AS bad
FROM fixture_log
WHERE venue IS NULL OR venue NOT IN ('Home', 'Away') OR result IS NULL OR result NOT IN ('W', 'D', 'L')"""
# Rows loaded more than once (equal in all columns but log_id and captured_at).
REPEATED_LOG_ROWS_SQL = """SELECT min(log_id) AS first_log_id, count(*) AS rows, club, season, match_date, opponent
FROM fixture_log
GROUP BY row_index, match_date, comp, venue, result, gf, ga, opponent, xg, xga, poss, sh, sot,
         sot_pct, g_per_sh, g_per_sot, season, club
HAVING count(*) >= 2"""


def derive_aliases(log: DataFrame) -> DataFrame:
    """For each opponent name that no club has, the club whose own rows mirror its matches best.

    A match's two clubs log the same day and competition, opposite venues and swapped
    scores.  ``matches`` counts where a name was seen, ``support`` how many of these its
    best ``club`` mirrors; level clubs leave ``club`` null.
    """
    clubs = log.select(F.col("club").alias("opponent")).distinct()
    names = log.where("opponent IS NOT NULL").select("opponent").distinct().join(clubs, "opponent", "left_anti")
    rows = log.where("venue IN ('Home', 'Away') AND match_date IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL")
    own = rows.select("opponent", "comp", "match_date", "club", "venue", "gf", "ga").distinct().join(
        names, "opponent", "left_semi")
    mirrored = rows.select(
        "comp", "match_date", F.when(F.col("venue") == "Home", "Away").otherwise("Home").alias("venue"),
        F.col("ga").alias("gf"), F.col("gf").alias("ga"), F.col("club").alias("candidate")).distinct()
    seen = own.select("opponent", "comp", "match_date", "club").distinct().groupBy("opponent").agg(
        F.count("*").alias("matches"))
    support = own.join(mirrored, ["comp", "match_date", "venue", "gf", "ga"]).where("candidate <> club").select(
        "opponent", "comp", "match_date", "club", "candidate").distinct().groupBy("opponent", "candidate").agg(
        F.count("*").alias("support"))
    most = support.groupBy("opponent").agg(F.max("support").alias("support"))
    best = support.join(most, ["opponent", "support"]).groupBy("opponent", "support").agg(
        F.when(F.count("*") == 1, F.min("candidate")).alias("club"))
    return names.join(seen, "opponent", "left").join(best, "opponent", "left").select(
        "opponent", "club", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matches", "support")])


def derived_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which club each unknown opponent name stands for, worked out from the matches."""
    return derive_aliases(fixture_log(spark, tables_dir))


# The club whose rows mirror most of an unknown name's matches.
DERIVED_ALIASES_SQL = """WITH names AS (
  SELECT DISTINCT opponent FROM fixture_log
  WHERE opponent IS NOT NULL AND opponent NOT IN (SELECT club FROM fixture_log WHERE club IS NOT NULL)),
usable AS (
  SELECT * FROM fixture_log
  WHERE venue IN ('Home', 'Away') AND match_date IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL),
seen AS (SELECT opponent, count(DISTINCT (comp, match_date, club)) AS matches FROM usable GROUP BY opponent),
support AS (
  SELECT u.opponent, m.club, count(DISTINCT (u.comp, u.match_date, u.club)) AS support
  FROM usable u JOIN usable m ON m.comp = u.comp AND m.match_date = u.match_date AND m.venue <> u.venue
                             AND m.gf = u.ga AND m.ga = u.gf AND m.club <> u.club
  GROUP BY u.opponent, m.club),
best AS (
  SELECT opponent, support, CASE WHEN count(*) = 1 THEN min(club) END AS club
  FROM support s WHERE support = (SELECT max(support) FROM support x WHERE x.opponent = s.opponent)
  GROUP BY opponent, support)
SELECT n.opponent, b.club, coalesce(s.matches, 0) AS matches, coalesce(b.support, 0) AS support
FROM names n LEFT JOIN seen s ON s.opponent = n.opponent LEFT JOIN best b ON b.opponent = n.opponent"""
