"""Name and URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site root that relative links on the captured pages are resolved against.
SITE_ORIGIN = "https://stats.example.net"


def name_from_url(url: Column | str, marker: str = "-Stats") -> Column:
    """Club name from a club page URL: the last path segment with every
    ``marker`` removed and each hyphen turned into a space."""
    col = F.col(url) if isinstance(url, str) else url
    segment = F.substring_index(col, "/", -1)
    return F.replace(F.replace(segment, F.lit(marker), F.lit("")), F.lit("-"), F.lit(" "))


def absolute_url(href: Column | str, origin: str = SITE_ORIGIN) -> Column:
    """Prefix a site-relative href (one starting with '/') with the origin."""
    col = F.col(href) if isinstance(href, str) else href
    return F.when(col.startswith("/"), F.concat(F.lit(origin), col)).otherwise(col)


def strip_marker(value: Column | str, marker: str = "vs ") -> Column:
    """Remove every occurrence of ``marker`` (not only a leading one)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.replace(col, F.lit(marker), F.lit(""))
