"""Typing of raw rows: text counters to integers, mixed-type counters resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope import schemas
from chanscope.functions import resolve_long_branch, resolve_whole_branch, to_count, utc_date
from chanscope.schemas import CHANNEL_COUNTERS, VIDEO_COUNTERS


def coerce_counts(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Parse the given text counters to bigint in place; missing stays missing."""
    return df.withColumns({c: to_count(c) for c in cols})


def type_videos(raw: DataFrame) -> DataFrame:
    """Raw video rows with their four counters parsed."""
    return coerce_counts(raw, VIDEO_COUNTERS)


def type_channels(raw: DataFrame) -> DataFrame:
    """Raw channel rows with their three counters parsed."""
    return coerce_counts(raw, CHANNEL_COUNTERS)


def resolve_choice(df: DataFrame, cols: tuple[str, ...] = ("views", "favorite"),
                   lossless: bool = False) -> DataFrame:
    """Resolve mixed-type counter structs to bigint.

    The default keeps only the integer branch, so values the crawler typed as
    double or string are lost; ``lossless`` also takes whole numbers from those.
    """
    resolve = resolve_whole_branch if lossless else resolve_long_branch
    return df.withColumns({c: resolve(c) for c in cols})


def crawled_metrics(df: DataFrame, lossless: bool = False) -> DataFrame:
    """The metrics layout of crawled counters, with the mixed-type columns resolved."""
    resolved = resolve_choice(df, lossless=lossless)
    return resolved.select("views", F.col("likes").cast("bigint"), "favorite",
                           F.col("comments").cast("bigint"), "video_id", "inserted_date")


def with_published_date(df: DataFrame, source: str = "published_at",
                        col: str = "published_date") -> DataFrame:
    """Cut an ISO-8601 publish timestamp to its UTC calendar date."""
    return df.withColumn(col, utc_date(source))


def video_dimension(videos: DataFrame) -> DataFrame:
    """The descriptive columns of video snapshot rows: the curated dimension."""
    return videos.select(*[f.name for f in schemas.VIDEO_DIMENSION.fields])


def video_daily_metrics(videos: DataFrame) -> DataFrame:
    """The four lifetime counters of typed video rows with their key: the curated
    metrics (totals as collected, not daily changes)."""
    return videos.select(*[f.name for f in schemas.VIDEO_METRICS.fields])
