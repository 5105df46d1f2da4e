"""Staging jobs: typing raw rows, splitting them into curated shapes, selecting
snapshots and windows, flattening landed responses and checking their shape."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import snapshots as snap
from chanscope.operators.aggregates import batch_ids as batches_of
from chanscope.operators.joins import (
    attach_channel as attach_names,
    attach_latest_channel as attach_latest_names,
    attach_playlist as attach_dims,
    expand_channels as expand,
)
from chanscope.operators.quality import playlist_completeness as completeness_of
from chanscope.operators.typing import crawled_metrics, type_channels, type_videos
from chanscope.operators.typing import video_daily_metrics as metrics_of
from chanscope.operators.typing import video_dimension as dimension_of
from chanscope.plans import inputs
from chanscope.sources import responses
from chanscope.sources.tables import load


def type_channel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every raw channel row with its counters parsed to integers."""
    return type_channels(inputs.raw_channels(spark, root))


def type_video_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every raw video row with its four counters parsed to integers."""
    return type_videos(inputs.raw_videos(spark, root))


def video_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The descriptive columns of each distinct video row: the curated dimension."""
    return dimension_of(snap.distinct_videos(inputs.raw_videos(spark, root)))


def video_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four lifetime counters of each distinct video row: the curated metrics."""
    return metrics_of(inputs.videos(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed video rows of the table-wide newest snapshot day."""
    return inputs.latest_videos(spark, root)


def max_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot day of each raw snapshot table."""
    return snap.max_snapshot({"channel_snapshots": inputs.raw_channels(spark, root),
                              "video_snapshots": inputs.raw_videos(spark, root)})


def newer_than(spark: SparkSession, root: str, mark: str | dt.date = "2026-03-10") -> DataFrame:
    """Raw video rows strictly newer than a load mark."""
    return snap.newer_than(inputs.raw_videos(spark, root), mark)


def trailing_days(spark: SparkSession, root: str, as_of: str | dt.date | None = None
                  ) -> DataFrame:
    """Raw video rows published from eleven months before the report day to that day."""
    return snap.trailing_days(inputs.raw_videos(spark, root),
                              inputs.report_day(spark, root, as_of), 11)


def trailing_months(spark: SparkSession, root: str, as_of: str | dt.date | None = None
                    ) -> DataFrame:
    """Raw video rows published in the twelve whole months ending with the report
    day's month, with their month key."""
    return snap.trailing_months(inputs.raw_videos(spark, root),
                                inputs.report_day(spark, root, as_of), 11)


def for_channels(spark: SparkSession, root: str, playlists: Iterable[str]) -> DataFrame:
    """Raw video rows of chosen channels by uploads playlist id."""
    return snap.for_channels(inputs.raw_videos(spark, root), list(playlists))


def attach_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct video row with its channel's names of the same day (or null)."""
    named = attach_names(snap.distinct_videos(inputs.raw_videos(spark, root)),
                         inputs.raw_channels(spark, root))
    return named.select("video_id", "playlist_id", "inserted_date", "channel_name")


def attach_latest_channel(spark: SparkSession, root: str) -> DataFrame:
    """Newest-snapshot videos with the channel table's newest names, by playlist only."""
    named = attach_latest_names(inputs.latest_videos(spark, root),
                                inputs.raw_channels(spark, root).distinct())
    return named.select("video_id", "playlist_id", "views", "channel_name")


def attach_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Each metrics row with the playlist of the same video and day."""
    vids = inputs.videos(spark, root)
    joined = attach_dims(vids.select("video_id", "inserted_date", "views"), vids)
    return joined.select("video_id", "inserted_date", "views", "playlist_id")


def resolve_choice_long(spark: SparkSession, root: str) -> DataFrame:
    """Crawled counters with only the integer branch of views and favorite kept."""
    return crawled_metrics(load(spark, root, "crawled_counters"), lossless=False)


def resolve_choice_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Crawled counters with whole numbers taken from whichever branch holds them."""
    return crawled_metrics(load(spark, root, "crawled_counters"), lossless=True)


def flatten_channels(spark: SparkSession, root: str) -> DataFrame:
    """Landed channel-list responses as one typed row per channel and day."""
    return responses.flatten_channels(load(spark, root, "channel_responses"))


def flatten_playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed playlist pages as ordered video ids per playlist and day."""
    return responses.flatten_playlist_pages(load(spark, root, "playlist_pages"))


def flatten_videos(spark: SparkSession, root: str) -> DataFrame:
    """Landed video-detail responses as one typed row per video item."""
    return responses.flatten_videos(load(spark, root, "video_responses"))


def consistent_pages(pages: DataFrame) -> DataFrame:
    """Distinct page rows of playlists (per day) where no page number has two bodies."""
    keys = ["inserted_date", "playlist_id"]
    distinct_pages = pages.distinct()
    conflicted = (distinct_pages.groupBy(*keys, "page_no").count()
                  .where(F.col("count") > 1).select(*keys).distinct())
    return distinct_pages.join(conflicted, keys, "left_anti")


def batch_ids(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Each playlist's listing split into comma-joined request batches of ``size`` ids."""
    pages = consistent_pages(load(spark, root, "playlist_pages"))
    return batches_of(responses.flatten_playlist_pages(pages), size)


def expand_channels(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day, each channel's listed video ids that have a detail record."""
    chans = responses.flatten_channels(load(spark, root, "channel_responses"))
    pages = responses.flatten_playlist_pages(load(spark, root, "playlist_pages"))
    vids = responses.flatten_videos(load(spark, root, "video_responses"))
    return expand(chans, pages, vids)


def playlist_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each playlist's landed pages and detail batches are complete, per day."""
    return completeness_of(load(spark, root, "playlist_pages"), load(spark, root, "video_responses"))
