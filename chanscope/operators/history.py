"""Change over snapshot history: gains, growth, vanished videos, renames, titles.

Counters are lifetime totals, so change is the difference between two consecutive
days on which a key has rows.  Windows here are partitioned by a video or a
(channel, day) pair, whose groups are bounded by the number of snapshot days;
per-channel steps run over one row per channel and day, never over video rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions import months_before
from chanscope.functions.dates import date_value


def _previous_day(days: DataFrame, key: list[str], col: str = "inserted_date",
                  out: str = "prev_date") -> DataFrame:
    w = Window.partitionBy(*key).orderBy(col)
    return days.withColumn(out, F.lag(col).over(w))


def day_over_day(df: DataFrame, key: list[str], values: list[str],
                 col: str = "inserted_date") -> DataFrame:
    """Per key and day, the greatest of each value, the previous day with rows for the
    key and each value's change since then; only days that have a previous day."""
    daily = df.groupBy(*key, col).agg(*[F.max(v).alias(v) for v in values])
    w = Window.partitionBy(*key).orderBy(col)
    out = daily.withColumn("prev_date", F.lag(col).over(w))
    for v in values:
        out = out.withColumn(f"prev_{v}", F.lag(v).over(w))
    return out.where(F.col("prev_date").isNotNull())


def daily_view_gain(videos: DataFrame) -> DataFrame:
    """Per video and day: views, the previous day's views and the gain (can be
    negative); days without rows for the video are skipped, not zero."""
    out = day_over_day(videos, ["video_id"], ["views"])
    return out.select("video_id", "inserted_date", "prev_date", "views",
                      F.col("prev_views"), (F.col("views") - F.col("prev_views")).alias("view_gain"))


def channel_daily_growth(channels: DataFrame) -> DataFrame:
    """Per channel (uploads playlist) and day, the change of each lifetime counter
    since the channel's previous day with rows."""
    counters = ["subscriber", "views", "videos"]
    out = day_over_day(channels, ["playlist_id"], counters)
    return out.select("playlist_id", "inserted_date", "prev_date",
                      *[(F.col(c) - F.col(f"prev_{c}")).alias(f"{c}_change") for c in counters])


def vanished_videos(videos: DataFrame) -> DataFrame:
    """Videos listed on a playlist's previous collected day but not on this one.

    The day-to-next-day map has one row per playlist and day; joining it to the
    (playlist, day, video) rows keys on the playlist's day, and the absence check
    is an anti join on (playlist, day, video), which spreads even a hot channel.
    """
    listed = (videos.where(F.col("playlist_id").isNotNull())
              .select("playlist_id", "inserted_date", "video_id").distinct())
    days = listed.select("playlist_id", "inserted_date").distinct()
    w = Window.partitionBy("playlist_id").orderBy("inserted_date")
    next_day = (days.withColumn("next_date", F.lead("inserted_date").over(w))
                .where(F.col("next_date").isNotNull()))
    carried = (listed.join(next_day, ["playlist_id", "inserted_date"], "inner")
               .select("playlist_id", F.col("next_date").alias("inserted_date"), "video_id",
                       F.col("inserted_date").alias("prev_date")))
    return carried.join(listed, ["playlist_id", "inserted_date", "video_id"], "left_anti")


def title_changes(videos: DataFrame) -> DataFrame:
    """Title edits between a video's consecutive days with rows: each title gone since
    the previous day paired with each title new on this day.

    A video has one title a day, or a few, so they travel as a set and one shuffle by
    video is enough."""
    w = Window.partitionBy("video_id").orderBy("inserted_date")
    days = (videos.groupBy("video_id", "inserted_date")
            .agg(F.collect_set("title").alias("_now"))
            .withColumns({"prev_date": F.lag("inserted_date").over(w),
                          "_before": F.lag("_now").over(w)}))
    return (days.withColumn("old_title", F.explode(F.array_except("_before", "_now")))
            .withColumn("new_title", F.explode(F.array_except("_now", "_before")))
            .select("video_id", "inserted_date", "prev_date", "old_title", "new_title"))


def renamed_channels(channels: DataFrame) -> DataFrame:
    """Channels seen under two or more exact names, with when each name was seen."""
    per_name = channels.groupBy("playlist_id", "channel_name").agg(
        F.min("inserted_date").alias("first_date"), F.max("inserted_date").alias("last_date"),
        F.count_distinct("inserted_date").cast("int").alias("days"))
    w = Window.partitionBy("playlist_id")
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(w))
            .where(F.col("_names") >= 2).drop("_names"))


def video_lifecycle(videos: DataFrame) -> DataFrame:
    """First and last day each video was seen, days seen, and whether it is gone
    from the table's newest day."""
    newest = videos.agg(F.max("inserted_date")).scalar()
    return (videos.groupBy("video_id").agg(
        F.min("inserted_date").alias("first_seen"), F.max("inserted_date").alias("last_seen"),
        F.count_distinct("inserted_date").cast("int").alias("days_seen"))
        .withColumn("gone", F.col("last_seen") < newest))


def channel_churn(videos: DataFrame) -> DataFrame:
    """Per channel and collected day (after its first): videos listed, videos added
    since the channel's previous collected day and videos gone since then.

    Today's ids and the previous day's ids carried forward are full-outer joined on
    (playlist, day, video), so the comparison is spread by video id, and only the
    per-day counts are aggregated.
    """
    listed = (videos.where(F.col("playlist_id").isNotNull())
              .select("playlist_id", "inserted_date", "video_id").distinct())
    days = listed.select("playlist_id", "inserted_date").distinct()
    w = Window.partitionBy("playlist_id").orderBy("inserted_date")
    steps = (days.withColumn("prev_date", F.lag("inserted_date").over(w))
             .where(F.col("prev_date").isNotNull()))
    current = listed.join(steps, ["playlist_id", "inserted_date"], "inner") \
        .withColumn("_now", F.lit(True))
    carried = (listed.join(steps.withColumnRenamed("inserted_date", "_next")
                           .withColumnRenamed("prev_date", "inserted_date"),
                           ["playlist_id", "inserted_date"], "inner")
               .select("playlist_id", F.col("_next").alias("inserted_date"), "video_id",
                       F.col("inserted_date").alias("prev_date"), F.lit(True).alias("_before")))
    both = current.join(carried, ["playlist_id", "inserted_date", "video_id", "prev_date"],
                        "full_outer")
    return both.groupBy("playlist_id", "inserted_date", "prev_date").agg(
        F.count_if(F.col("_now")).alias("listed_videos"),
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("videos_added"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("videos_vanished"))


def subscriber_milestones(channels: DataFrame) -> DataFrame:
    """First snapshot day each channel (uploads playlist) had at least 10**k
    subscribers, for every power of ten it reached.

    Each row expands into the milestones it passes (at most 19 for a 64-bit count)
    and the first day per (channel, milestone) is a plain two-phase aggregate.
    """
    rows = channels.where(F.col("playlist_id").isNotNull() & (F.col("subscriber") >= 10))
    digits = F.length(F.col("subscriber").cast("string"))
    passed = rows.select("playlist_id", "inserted_date",
                         F.explode(F.sequence(F.lit(1), digits - 1)).alias("power"))
    return (passed.groupBy("playlist_id", "power")
            .agg(F.min("inserted_date").alias("first_date"))
            .select("playlist_id", F.pow(F.lit(10), F.col("power")).cast("bigint")
                    .alias("milestone"), "first_date"))


def publish_cadence(videos: DataFrame, as_of: Column | str | dt.date, months: int = 12
                    ) -> DataFrame:
    """Per channel: publishing days in the ``months`` months up to ``as_of``, videos
    published on them, and the median gap in days between consecutive publishing
    days (null with fewer than two).

    Videos are first reduced to distinct (channel, publishing day) pairs, so each
    channel's gap window holds at most one row per day of the period however many
    videos it publishes.
    """
    end = date_value(as_of)
    window = videos.where(F.col("playlist_id").isNotNull()
                          & (F.col("published_date") > months_before(end, months))
                          & (F.col("published_date") <= end))
    once = window.groupBy("playlist_id", "video_id").agg(
        F.min("published_date").alias("published_date"))
    days = once.groupBy("playlist_id", "published_date").agg(F.count(F.lit(1)).alias("_videos"))
    w = Window.partitionBy("playlist_id").orderBy("published_date")
    gaps = days.withColumn("_gap", F.datediff("published_date",
                                              F.lag("published_date").over(w)))
    return gaps.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("publishing_days"),
        F.sum("_videos").alias("videos"),
        F.median("_gap").alias("median_gap_days"))


def validity_ranges(rows: DataFrame, version: list[str], day: str = "inserted_date") -> DataFrame:
    """Daily full snapshots as ranges: one row for each longest run of consecutive snapshot
    days that have a row with the same ``version`` columns (nulls equal).

    ``valid_from`` and ``valid_to`` are the run's first and last day, ``is_current`` says
    whether it reaches the newest day.  The rows with valid_from <= day <= valid_to are exactly
    the distinct versions of that day (``as_of_day``).  Days are numbered as the table has them,
    so a calendar day without any snapshot ends no run.
    """
    number = F.row_number().over(Window.orderBy(day))
    # One row for each snapshot day: few enough to send to every task.
    days = rows.select(day).distinct().select(
        day, number.alias("_number"), (F.max(day).over(Window.partitionBy()) == F.col(day))
        .alias("_newest"))
    place = F.row_number().over(Window.partitionBy(*version).orderBy("_number"))
    return (rows.select(*version, day).distinct().join(F.broadcast(days), day)
            .withColumn("_run", F.col("_number") - place)
            .groupBy(*version, "_run")
            .agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to"),
                 F.max("_newest").alias("is_current")).drop("_run"))


def as_of_day(ranges: DataFrame, day: Column | str | dt.date) -> DataFrame:
    """The versions of one snapshot day, rebuilt from their ranges."""
    return (ranges.where(date_value(day).between(F.col("valid_from"), F.col("valid_to")))
            .drop("valid_from", "valid_to", "is_current"))
