"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so one pass over the
documents computes the measures and the verdict without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "be", "with", "as",
    "de", "la", "le", "et", "les", "des", "un", "une", "que", "dans", "pour", "est",
    "der", "die", "und", "den", "von", "das", "nicht", "mit", "sich", "auf",
    "el", "los", "en", "y", "del", "las", "por", "con", "no", "una",
]


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


RULES = [
    Rule("n_words", 50, 200_000),
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_word_share", 0.06, 1.0),
    Rule("dup_line_share", 0.0, 0.5),
]


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Sorting a short hash of every window, packed with its place, finds the few places
    that may repeat; sorting the texts of those windows settles which do.  Each settled
    place covers the words up to the next, ``size`` at most.
    """
    low = (1 << 31) - 1

    def same(x: Column, y: Column) -> Column:
        return F.shiftright(x, 31) == F.shiftright(y, 31)

    def suspects(w: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.shiftleft(
            F.xxhash64(*[F.get(w, i + k) for k in range(size)]), 31).bitwiseOR(i.cast("long")))
        return bind(F.sort_array(packed), lambda s: F.transform(
            F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))),
            lambda x: x.bitwiseAND(low).cast("int")))

    def covered(w: Column) -> Column:
        windows = F.transform(suspects(w), lambda i: F.struct(
            F.concat_ws(" ", *[F.get(w, i + k) for k in range(size)]).alias("text"), i.alias("at")))
        places = bind(F.sort_array(windows), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["text"] == x["text"])
                     | (F.get(s, k + 1)["text"] == x["text"])), lambda x: x["at"])))
        steps = bind(places, lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(words, lambda w: F.when(F.size(w) >= size, covered(w)).otherwise(0))


def measures(text: Column) -> Column:
    """The counts and ratios that rules may name, as one struct."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        n = F.greatest(F.size(w), F.lit(1))
        chars = F.length(F.array_join(w, ""))
        stops = F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))
        symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS))
        return bind(F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("unlike"),
                             symbols.alias("symbols"), chars.alias("chars")), lambda c: F.struct(
            F.size(w).cast("long").alias("n_words"),
            c["chars"].cast("long").alias("word_chars"),
            c["symbols"].cast("long").alias("n_symbols"),
            (c["all"] - c["unlike"]).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            (c["chars"] / n).alias("mean_word_chars"),
            (c["symbols"] / n).alias("symbols_per_word"),
            (stops / n).alias("stop_word_share"),
            ((c["all"] - c["unlike"]) / F.greatest(c["all"], F.lit(1)))
            .alias("dup_line_share")))

    return bind(words_of(text), of_words)


def compile_rules(rules: list[Rule], source: Column) -> Column:
    """One boolean column: every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & source[rule.measure].between(rule.low, rule.high)
    return verdict


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every text: id, measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated
    three-word windows.  A null or empty text has no words and fails.  Repeated rows
    are judged each by itself; other columns are ignored.
    """
    judged = docs.select(F.col(f"`{id_col}`"), measures(F.col(f"`{text_col}`")).alias("m"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return judged.select(F.col(f"`{id_col}`"), "m.*", failed.alias("base_failed"),
                         (~failed & compile_rules(rules, F.col("m"))).alias("kept"))
