"""History jobs: change between snapshot days, vanished and renamed, current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chanscope import schemas
from chanscope.operators import history as hist
from chanscope.operators import trends, uploads
from chanscope.operators.snapshots import on_days
from chanscope.operators.typing import type_channels, type_videos
from chanscope.plans import inputs
from chanscope.session import fresh_folder
from chanscope.streaming.state import StateTable


def daily_view_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per video, views gained since its previous snapshot day with rows."""
    return hist.daily_view_gain(type_videos(inputs.raw_videos(spark, root)))


def channel_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, change of subscribers, views and videos between its snapshot days."""
    return hist.channel_daily_growth(type_channels(inputs.raw_channels(spark, root)))


def vanished_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos dropped from their channel's listing since its previous collected day."""
    return hist.vanished_videos(inputs.raw_videos(spark, root)).select(
        "playlist_id", "inserted_date", "video_id", "prev_date")


def title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Title edits between a video's consecutive snapshot days."""
    return hist.title_changes(inputs.raw_videos(spark, root))


def renamed_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels seen under more than one name, with when each name was seen."""
    return hist.renamed_channels(inputs.raw_channels(spark, root))


def video_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """When each video was first and last seen, and whether it is gone now."""
    return hist.video_lifecycle(inputs.raw_videos(spark, root))


def video_current_state(spark: SparkSession, root: str, state_path: str | None = None,
                        days: list | None = None) -> DataFrame:
    """Merge snapshot days into a current-state table keyed by video (newest day wins;
    a vanished video keeps its last row) and return the state with ``last_seen``.

    ``days`` lists the merges to apply in order, each a list of snapshot days; by
    default all days are merged in one step, which yields the same state as merging
    them one by one in date order.
    """
    state_path = state_path or f"{fresh_folder(spark, 'video-state')}/state"
    # The merge drops repeated rows itself.
    typed = type_videos(inputs.raw_videos(spark, root))
    state = StateTable(spark, state_path, schemas.VIDEO, "video_id", "inserted_date", buckets=32)
    for step in (days or [None]):
        state.upsert(typed if step is None else on_days(typed, step))
    return state.read().withColumnRenamed("inserted_date", "last_seen")


def channel_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and collected day: videos listed, added and gone since the
    channel's previous collected day."""
    return hist.channel_churn(inputs.raw_videos(spark, root))


def subscriber_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First snapshot day each channel reached each power of ten of subscribers."""
    return hist.subscriber_milestones(type_channels(inputs.raw_channels(spark, root)))


def publish_cadence(spark: SparkSession, root: str, as_of: str | dt.date | None = None
                    ) -> DataFrame:
    """Per channel, publishing days, videos and the median gap between publishing days
    over the twelve months up to the report day, from the newest snapshot."""
    return hist.publish_cadence(inputs.latest_videos(spark, root),
                                inputs.report_day(spark, root, as_of), 12)


def video_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily video dimension as validity ranges, from which any day can be rebuilt."""
    return hist.validity_ranges(inputs.raw_videos(spark, root),
                                ["video_id", "title", "published_date", "playlist_id"])


def trending_videos(spark: SparkSession, root: str, days: int = 7, k: int = 10) -> DataFrame:
    """Each channel's ``k`` highest gains of views over the last ``days`` days, with all
    videos sharing them."""
    return trends.trending(type_videos(inputs.raw_videos(spark, root)), days, k)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers, views and videos of all channels together on every calendar day."""
    return trends.carried_totals(type_channels(inputs.raw_channels(spark, root)))


def launch_curve(spark: SparkSession, root: str, last_age: int = 7) -> DataFrame:
    """Views of each channel's videos on each day of their first week."""
    return trends.launch_curve(type_videos(inputs.raw_videos(spark, root)), last_age)


def catalogue_gain(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Views each channel gained in the last ``days`` days, by the month in which the watched
    videos were published: whether new uploads or old ones carry it."""
    return trends.catalogue_gain(type_videos(inputs.raw_videos(spark, root)), days)


def weekly_digest(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each channel's last week: subscribers and views gained, uploads, and its place."""
    return trends.weekly_digest(type_channels(inputs.raw_channels(spark, root)),
                                inputs.raw_videos(spark, root), days)


def title_words(spark: SparkSession, root: str) -> DataFrame:
    """Which words in a channel's titles go with more or fewer views than usual."""
    return uploads.title_words(type_videos(inputs.raw_videos(spark, root)))


def first_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Views to expect for new uploads a week after publication, from their first day."""
    return uploads.first_week_forecast(type_videos(inputs.raw_videos(spark, root)))
