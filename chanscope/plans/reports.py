"""The channel reports: subscribers, video counts, publishing trend, most-watched
videos and monthly views, plus the series behind their charts.

Reports run as of a report day (``as_of``), by default the newest snapshot day of
the video table, so reruns over the same data give the same numbers.  "Newest
snapshot" means each table's own newest day: when the channel table lags the video
table by a day, names found by (playlist, day) come out null, as they would in a
report over the curated tables.

Every report takes an optional ``data`` bundle of inputs; reports computed together
pass the same bundle so their common scans and shuffles are shared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions import in_thousands, month_key, month_label, months_before
from chanscope.functions.dates import date_value
from chanscope.operators.aggregates import (
    channel_series as series_of,
    count_by_month,
    count_videos,
    monthly_sums,
    month_axis as axis_of,
    share_of_total,
    trend_matrix as grid_of,
)
from chanscope.operators.joins import attach_channel, attach_latest_channel, attach_playlist
from chanscope.operators.ranking import preview, top_one_per_group, top_per_group
from chanscope.operators.snapshots import combine, latest_per_key, trailing_days
from chanscope.operators.sketches import approx_distinct, approx_quantiles
from chanscope.plans import curation
from chanscope.plans.inputs import Snapshots, report_day_value
from chanscope.session import fresh_folder

AsOf = Column | str | dt.date | None


def trend_order() -> list[Column]:
    """Report order of the publishing trend: channel (nulls first), then month."""
    return [F.col("channel_name").asc_nulls_first(), F.col("published_month").asc()]


def _data(spark: SparkSession, root: str, data: Snapshots | None) -> Snapshots:
    return data if data is not None else Snapshots(spark, root)


def latest_subscribers(spark: SparkSession, root: str, data: Snapshots | None = None
                       ) -> DataFrame:
    """Subscribers of each channel name from that name's newest snapshot, ties kept.
    A renamed channel appears once per name."""
    rows = latest_per_key(_data(spark, root, data).channels, "channel_name")
    return rows.select("channel_name", "subscriber")


def latest_subscribers_by_playlist(spark: SparkSession, root: str,
                                   data: Snapshots | None = None) -> DataFrame:
    """Newest subscriber count per channel keyed by its uploads playlist, so a renamed
    channel appears once, under the name stored on its newest row."""
    rows = latest_per_key(_data(spark, root, data).channels, "playlist_id")
    return rows.select("playlist_id", "channel_name", "subscriber", "inserted_date")


def subscriber_share(spark: SparkSession, root: str, data: Snapshots | None = None
                     ) -> DataFrame:
    """Each channel name's whole-number share of all subscribers (the acquisition pie)."""
    return share_of_total(latest_subscribers(spark, root, data), "subscriber")


def video_counts(spark: SparkSession, root: str, data: Snapshots | None = None) -> DataFrame:
    """Listed video rows per channel in the newest snapshot (the videos-published pie).
    Counts listed rows, not the channel's own video count."""
    d = _data(spark, root, data)
    named = attach_channel(d.latest_videos, d.latest_channel_rows)
    return count_videos(named).select("channel_name", "playlist_id", "video_count")


def video_share(spark: SparkSession, root: str, data: Snapshots | None = None) -> DataFrame:
    """Each channel's whole-number share of the newest snapshot's video rows."""
    return share_of_total(video_counts(spark, root, data), "video_count")


def _trend(videos: DataFrame, channels: DataFrame, as_of: Column) -> DataFrame:
    window = trailing_days(videos, as_of, 11)
    return count_by_month(attach_channel(window, channels))


def publishing_trend(spark: SparkSession, root: str, as_of: AsOf = None,
                     data: Snapshots | None = None) -> DataFrame:
    """Videos published per channel and month over the eleven months before the report
    day (the first month partial), counted on the newest snapshot only."""
    d = _data(spark, root, data)
    trend = _trend(d.latest_videos, d.raw_channels, d.report_day(as_of))
    return trend.orderBy(*trend_order())


def publishing_trend_all_snapshots(spark: SparkSession, root: str, as_of: AsOf = None,
                                   data: Snapshots | None = None) -> DataFrame:
    """The publishing trend counted over every snapshot day, so a video seen on n days
    counts n times: the sums a report over an unfiltered history gives."""
    d = _data(spark, root, data)
    trend = _trend(d.videos, d.raw_channels, d.report_day(as_of))
    return trend.orderBy(*trend_order())


def month_axis(spark: SparkSession, root: str, as_of: AsOf = None,
               data: Snapshots | None = None) -> DataFrame:
    """Distinct months of the publishing trend with their labels, in calendar order."""
    return axis_of(publishing_trend(spark, root, as_of, data))


def trend_matrix(spark: SparkSession, root: str, as_of: AsOf = None,
                 data: Snapshots | None = None) -> DataFrame:
    """The publishing trend as a full month-by-channel grid with zeros for gaps."""
    day = report_day_value(spark, root, as_of)
    return grid_of(publishing_trend(spark, root, day, data), day, 11)


def report_preview(spark: SparkSession, root: str, as_of: AsOf = None, n: int = 10,
                   data: Snapshots | None = None) -> DataFrame:
    """The first ``n`` rows of the publishing trend in report order."""
    return preview(publishing_trend(spark, root, as_of, data), trend_order(), n)


def most_watched(spark: SparkSession, root: str, data: Snapshots | None = None) -> DataFrame:
    """Each channel's most-viewed videos in the newest snapshot, ties kept.

    Views come from the metrics rows; each is paired with every playlist its video
    has that day, the maximum per playlist is found by aggregation and joined back,
    and names come from the channel table's own newest day by playlist alone.
    """
    d = _data(spark, root, data)
    paired = attach_playlist(d.latest_metrics.select("video_id", "inserted_date", "views"),
                             d.latest_videos)
    top = top_one_per_group(paired, "playlist_id", "views")
    named = attach_latest_channel(top, d.raw_channels.distinct())
    return named.select("channel_name", F.col("views"), "video_id")


def top_k_videos(spark: SparkSession, root: str, k: int = 10, data: Snapshots | None = None
                 ) -> DataFrame:
    """Each channel's ``k`` highest view counts in the newest snapshot with every video
    sharing them (dense rank, nulls last)."""
    d = _data(spark, root, data)
    ranked = top_per_group(d.latest_videos, "playlist_id", "views", k)
    named = attach_latest_channel(ranked, d.raw_channels.distinct())
    return named.select("channel_name", "playlist_id", "video_id", "views",
                        F.col("rank").cast("int"))


def channel_monthly_rows(spark: SparkSession, root: str, snapshots: str = "latest",
                         data: Snapshots | None = None) -> DataFrame:
    """Counter sums per channel name, playlist and month of publication.

    ``snapshots="latest"`` sums the newest snapshot only (lifetime totals must not be
    added across days); ``"all"`` sums every day, counting a video once per day seen.
    """
    d = _data(spark, root, data)
    vids = d.latest_videos if snapshots == "latest" else d.videos
    named = attach_channel(vids, d.raw_channels)
    return monthly_sums(named).select("channel_name", "playlist_id", "published_month",
                                      "totalviews", "totallikes", "totalfavorite",
                                      "totalcomments")


def channel_monthly_all_snapshots(spark: SparkSession, root: str,
                                  data: Snapshots | None = None) -> DataFrame:
    """Monthly sums over every snapshot day (each video counted once per day it appears)."""
    return channel_monthly_rows(spark, root, "all", data)


def monthly_views(spark: SparkSession, root: str, as_of: AsOf = None,
                  monthly: DataFrame | None = None, data: Snapshots | None = None
                  ) -> DataFrame:
    """Monthly view totals in thousands per channel for the twelve whole months ending
    with the report day's month, in month order; no top-n limit.  ``monthly`` may be
    the curated monthly table; by default it is computed from the newest snapshot."""
    d = _data(spark, root, data)
    day = d.report_day(as_of)
    rows = monthly if monthly is not None else d.monthly
    if rows is None:
        rows = channel_monthly_rows(spark, root, data=d)
    window = rows.where(F.col("published_month").between(month_key(months_before(day, 11)),
                                                         month_key(day)))
    return (window.select("channel_name", in_thousands("totalviews").alias("totalviews"),
                          "published_month",
                          month_label("published_month").alias("publishedmonthyear"))
            .orderBy("published_month"))


def channel_series(spark: SparkSession, root: str, as_of: AsOf = None,
                   data: Snapshots | None = None) -> DataFrame:
    """Each channel's monthly views as one month-ordered series (the bar charts)."""
    return series_of(monthly_views(spark, root, as_of, data=data), "channel_name")


def approx_distinct_videos(spark: SparkSession, root: str,
                           data: Snapshots | None = None) -> DataFrame:
    """Estimated distinct videos each channel listed over all snapshots."""
    return approx_distinct(_data(spark, root, data).raw_videos, "playlist_id", "video_id",
                           out="estimated_videos")


def views_quantiles(spark: SparkSession, root: str, data: Snapshots | None = None
                    ) -> DataFrame:
    """Median, 90th and 99th percentile of views per channel in the newest snapshot."""
    return approx_quantiles(_data(spark, root, data).latest_videos, "playlist_id", "views",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def engagement_rate(spark: SparkSession, root: str, data: Snapshots | None = None
                    ) -> DataFrame:
    """Per channel in the newest snapshot: listed videos, total views, likes and
    comments, and likes and comments per thousand views (null without views)."""
    latest = _data(spark, root, data).latest_videos
    # A video can be listed in several rows that differ in a counter or title.
    videos = latest.where(F.col("playlist_id").isNotNull()).groupBy("playlist_id", "video_id").agg(
        *[F.max(c).alias(c) for c in ("views", "likes", "comments")])
    totals = videos.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"),
        F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    per_k = F.when(F.col("views") > 0, F.lit(1000.0) / F.col("views"))
    return totals.select("playlist_id", "videos", "views", "likes", "comments",
                         (F.col("likes") * per_k).alias("likes_per_1k_views"),
                         (F.col("comments") * per_k).alias("comments_per_1k_views"))


def report_run(spark: SparkSession, root: str, as_of: AsOf = None, out: str | None = None,
               curated_root: str | None = None) -> DataFrame:
    """All five reports over the curated tables in one job, as the long table of numbers
    their charts draw: ``report``, ``series`` (the channel), ``x`` (label) and ``y`` (value).

    Without ``curated_root``, the raw tables are promoted into a fresh folder first.  The
    reports share one input bundle, so what they have in common is read once.  With ``out``
    (a folder that must not exist yet), the table is also written there as JSON lines, one
    folder per report, for chart code to pick up, and the written table is returned.
    """
    if curated_root is None:
        curated_root = fresh_folder(spark, "curated")
        curation.promote_snapshots(spark, root, curated_root)
    data = curation.CuratedTables(spark, curated_root)
    day = date_value(data.raw_videos.agg(F.max("inserted_date")).first()[0] if as_of is None
                     else as_of)

    def long(df: DataFrame, report: str, series: Column, x: Column, y: Column) -> DataFrame:
        return df.select(F.lit(report).alias("report"), series.cast("string").alias("series"),
                         x.cast("string").alias("x"), y.cast("double").alias("y"))

    parts = [
        long(subscriber_share(spark, root, data), "subscribers", F.col("channel_name"),
             F.lit("share_pct"), F.col("share_pct")),
        long(video_share(spark, root, data), "videos_published", F.col("channel_name"),
             F.col("playlist_id"), F.col("share_pct")),
        long(trend_matrix(spark, root, day, data), "publishing_trend", F.col("channel_name"),
             F.col("publishedmonthyear"), F.col("video_counts")),
        long(most_watched(spark, root, data), "most_watched", F.col("channel_name"),
             F.col("video_id"), F.col("views")),
        long(monthly_views(spark, root, day, data=data), "monthly_views",
             F.col("channel_name"), F.col("publishedmonthyear"), F.col("totalviews")),
    ]
    charts = combine(parts)
    if out is None:
        return charts
    charts.write.mode("errorifexists").partitionBy("report").json(out)
    return spark.read.schema(charts.schema).json(out).select(*charts.columns)
