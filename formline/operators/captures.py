"""Choosing which captured page to use for each URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_success(status: str = "http_status", html: str = "html"):
    """A capture is usable when the fetch returned 200 and the body survived."""
    return (F.col(status) == 200) & F.col(html).isNotNull()


def usable_captures(captures: DataFrame) -> DataFrame:
    """Per URL, the latest successful capture (ties to the larger capture_id).

    One aggregation with map-side partial aggregation: a URL fetched very
    many times is reduced on each partition before the shuffle, so only one
    candidate page per URL and partition crosses the network.
    """
    ok = captures.where(is_success())
    best = ok.groupBy("url").agg(F.max(F.struct(
        F.col("captured_at"), F.col("capture_id"), F.col("html"))).alias("_fl_best"))
    return best.select("url", F.col("_fl_best.capture_id").alias("capture_id"),
                       F.col("_fl_best.captured_at").alias("captured_at"),
                       F.col("_fl_best.html").alias("html"))


def usable_ids(captures: DataFrame) -> DataFrame:
    """Which capture :func:`usable_captures` chooses for each URL, without moving any page."""
    best = captures.where(is_success()).groupBy("url").agg(
        F.max(F.struct("captured_at", "capture_id")).alias("_fl_best"))
    return best.select("url", "_fl_best.capture_id", "_fl_best.captured_at")


def latest_status(captures: DataFrame) -> DataFrame:
    """Per URL: number of fetches, whether any succeeded, and the status of
    the latest fetch (by captured_at, ties to the larger capture_id)."""
    return captures.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(is_success().cast("int")).alias("_fl_any_ok"),
        F.max(F.struct(F.col("captured_at"), F.col("capture_id"), F.col("http_status")))
        .http_status.alias("latest_status"))


def failed_urls(captures: DataFrame) -> DataFrame:
    """URLs fetched but never captured successfully."""
    status = latest_status(captures)
    return status.where(F.col("_fl_any_ok") == 0).select("url", "fetches", "latest_status")
