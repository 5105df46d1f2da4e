"""Joins between videos, channels, metrics and dimensions.

No join here forces a broadcast: the channel side is small today but grows with the
number of channels and days, so the choice is left to the planner's size estimate
and, at run time, to adaptive execution, which turns a shuffle join into a
broadcast only when the measured side is below ``autoBroadcastJoinThreshold`` and
splits skewed partitions of a hot channel otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.operators.snapshots import latest_snapshot


def channel_names(channels: DataFrame, keys: tuple[str, ...] = ("playlist_id", "inserted_date")
                  ) -> DataFrame:
    """The distinct channel names per key."""
    return channels.select(*keys, "channel_name").distinct()


def attach_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join on playlist and snapshot day: one row per video row and each
    distinct name of its channel that day; unmatched videos keep a null name."""
    return videos.join(channel_names(channels), ["playlist_id", "inserted_date"], "left")


def attach_latest_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join on playlist alone to the names of the channel table's own newest
    day, whatever day the video rows are from."""
    names = channel_names(latest_snapshot(channels), ("playlist_id",))
    return videos.join(names, "playlist_id", "left")


def attach_playlist(metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of metrics rows to the distinct dimension keys on video and day."""
    dims = dimension.select("video_id", "inserted_date", "playlist_id").distinct()
    return metrics.join(dims, ["video_id", "inserted_date"], "left")


def group_mean(df: DataFrame, group: str, value: str, out: str | None = None) -> DataFrame:
    """Mean of the non-null ``value`` per ``group`` (a null group is one group)."""
    return df.groupBy(group).agg(F.avg(value).alias(out or f"avg_{value}"))


def above_group_mean(df: DataFrame, group: str, value: str, out: str | None = None
                     ) -> DataFrame:
    """Rows whose ``value`` is strictly above their group's mean, with that mean.

    An equi-join on the group with a residual ``>`` condition: the means side has
    one row per group, and a hot group's rows are split by the skew-join rule.
    """
    out = out or f"avg_{value}"
    means = group_mean(df.where(F.col(group).isNotNull()), group, value, out)
    left = df.alias("l")
    right = means.alias("r")
    joined = left.join(right, (F.col(f"l.{group}") == F.col(f"r.{group}"))
                       & (F.col(f"l.{value}") > F.col(f"r.{out}")), "inner")
    return joined.select("l.*", F.col(f"r.{out}"))


def expand_channels(channels: DataFrame, page_items: DataFrame, video_items: DataFrame
                    ) -> DataFrame:
    """Channels to their listed video ids to those ids that have a detail record.

    Replaces a per-channel request loop by two inner joins: on playlist and day to
    the listed ids, then on playlist, day and id to the detail items.
    """
    chans = channels.select("inserted_date", "channel_name", "playlist_id").distinct()
    listed = page_items.select("inserted_date", "playlist_id", "video_id").distinct()
    detailed = video_items.select("inserted_date", "playlist_id", "video_id").distinct()
    keys = ["inserted_date", "playlist_id"]
    return (chans.join(listed, keys, "inner")
            .join(detailed, keys + ["video_id"], "left_semi")
            .select("inserted_date", "channel_name", "playlist_id", "video_id"))
