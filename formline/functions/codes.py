"""Encodings of match fields and parsers for cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue encoding: the team plays at home (0) or away (1); anything else is unknown.
VENUE_CODES = {"Home": 0, "Away": 1}
# Result encoding: a win is the positive class; draws and losses are negative.
WIN_LABELS = {"W": 1, "D": 0, "L": 0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_values(value: Column | str, mapping: dict[str, int]) -> Column:
    """Exact-text lookup; values outside the mapping (and null) become null."""
    col = _col(value)
    out = None
    for key, code in mapping.items():
        out = (F.when(col == F.lit(key), F.lit(code)) if out is None
               else out.when(col == F.lit(key), F.lit(code)))
    return out.cast("int")


def venue_code(value: Column | str = "venue") -> Column:
    return encode_values(value, VENUE_CODES)


def win_label(value: Column | str = "result") -> Column:
    return encode_values(value, WIN_LABELS)


_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_long(text: Column | str, strip_commas: bool = True) -> Column:
    """Whole number from cell text; thousands separators removed; else null."""
    col = _col(text)
    if strip_commas:
        col = F.replace(col, F.lit(","), F.lit(""))
    return F.when(col.rlike(_INT), col.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal number from cell text with ',' removed; else null."""
    col = F.replace(_col(text), F.lit(","), F.lit(""))
    return F.when(col.rlike(_NUM), col.try_cast("double"))


def parse_score(text: Column | str) -> Column:
    """Goals from a score cell: the integer before any ' (' (as in '1 (4)')."""
    head = F.substring_index(_col(text), " (", 1)
    return F.when(head.rlike(_INT), head.try_cast("bigint"))


def parse_date(text: Column | str) -> Column:
    """A YYYY-MM-DD date; anything else (or an impossible date) is null."""
    col = _col(text)
    return F.when(col.rlike(_DATE), col.try_cast("date"))
