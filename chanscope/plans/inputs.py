"""Shared starting points of the jobs: the raw tables, de-duplicated and typed."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.dates import date_value
from chanscope.operators.snapshots import distinct_videos, latest_snapshot, newest_day
from chanscope.operators.typing import type_channels, type_videos
from chanscope.sources.tables import load


def raw_videos(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "video_snapshots")


def raw_channels(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "channel_snapshots")


def videos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw video rows, typed (identical landed rows count once)."""
    return type_videos(distinct_videos(raw_videos(spark, root)))


def channels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw channel rows, typed."""
    return type_channels(raw_channels(spark, root).distinct())


def latest_videos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed video rows of the video table's newest day.  The day filter is
    applied before de-duplication so only that day's rows are shuffled."""
    return type_videos(distinct_videos(latest_snapshot(raw_videos(spark, root))))


def report_day(spark: SparkSession, root: str, as_of: Column | str | dt.date | None) -> Column:
    """The report day: the given date, else the newest snapshot day of the videos."""
    if as_of is None:
        return newest_day(raw_videos(spark, root))
    return date_value(as_of)


def report_day_value(spark: SparkSession, root: str, as_of: Column | str | dt.date | None
                     ) -> Column:
    """Like ``report_day`` but resolved to a literal first (one tiny aggregate), for
    expressions such as generators that cannot hold a subquery."""
    if as_of is None:
        value = raw_videos(spark, root).agg(F.max("inserted_date")).first()[0]
        return date_value(value)
    return date_value(as_of)


class Snapshots:
    """The inputs of one job, each frame built once.

    Reports combined into one plan (``report_run``) take the same bundle, so they
    share one newest-day subquery per table and Spark can reuse the scans and
    shuffles they have in common instead of recomputing them per report.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def raw_videos(self) -> DataFrame:
        return raw_videos(self.spark, self.root)

    @cached_property
    def raw_channels(self) -> DataFrame:
        return raw_channels(self.spark, self.root)

    @cached_property
    def videos(self) -> DataFrame:
        return type_videos(distinct_videos(self.raw_videos))

    @cached_property
    def channels(self) -> DataFrame:
        return type_channels(self.raw_channels.distinct())

    @cached_property
    def latest_videos(self) -> DataFrame:
        return type_videos(distinct_videos(latest_snapshot(self.raw_videos)))

    @property
    def latest_metrics(self) -> DataFrame:
        """Counters of the newest day's videos."""
        return self.latest_videos

    # The monthly table, where it is stored; reports compute it otherwise.
    monthly: DataFrame | None = None

    @cached_property
    def latest_channel_rows(self) -> DataFrame:
        return latest_snapshot(self.raw_channels)

    @cached_property
    def newest_video_day(self) -> Column:
        return newest_day(self.raw_videos)

    def report_day(self, as_of: Column | str | dt.date | None) -> Column:
        return self.newest_video_day if as_of is None else date_value(as_of)
