"""What moves: videos gaining views, totals over all channels, and views after a launch.

Counters are lifetime totals of days that can be missing, so each measure first says which
day's value stands for a day without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions import month_key
from chanscope.operators.ranking import group_median, place_overall, top_per_group
from chanscope.operators.snapshots import newest_day

COUNTERS = {"subscriber": "subscribers", "views": "views", "videos": "videos"}


def view_gains(videos: DataFrame, days: int = 7) -> DataFrame:
    """``playlist_id, video_id, published, views, gain`` for each playlist and video of the
    newest day: its views and how many it has gained since ``days`` days before.

    A video counts from its latest day on or before the base day, so a gap in its snapshots
    does no harm.  One published since then counts from zero; one that is older but was never
    seen before has no known gain (null).  One pass groups all rows by video.
    """
    newest = newest_day(videos)
    base_day = F.date_sub(newest, days)
    now = F.col("inserted_date") == newest
    # The latest day wins, and of its rows the one with the most views.
    base = F.max(F.when(F.col("inserted_date") <= base_day, F.struct("inserted_date", "views")))
    each = videos.groupBy("video_id").agg(
        F.max(F.when(now, F.col("views"))).alias("views"), base.alias("base"),
        F.min("published_date").alias("published"),
        F.collect_set(F.when(now, F.struct("playlist_id"))).alias("playlists"))
    before = F.when(F.col("base").isNotNull(), F.col("base.views")).when(
        F.col("published") > base_day, F.lit(0))
    return (each.withColumn("gain", F.col("views") - before)
            .select(F.explode("playlists").alias("p"), "video_id", "published", "views", "gain")
            .select("p.playlist_id", "video_id", "published", "views", "gain"))


def trending(videos: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """``playlist_id, video_id, views, gain, rank``: the videos of the newest day whose views
    grew most since ``days`` days before it, up to the ``k``-th highest gain of each playlist."""
    gains = view_gains(videos, days).where("gain > 0").drop("published")
    return top_per_group(gains, "playlist_id", "gain", k).select(
        "playlist_id", "video_id", "views", "gain", F.col("rank").cast("int").alias("rank"))


def catalogue_gain(videos: DataFrame, days: int = 7) -> DataFrame:
    """``playlist_id, published_month, videos, view_gain``: the views that each playlist gained
    in the last ``days`` days, by the month in which the watched videos were published.

    Gains can be negative; videos without a known gain are left out."""
    return (view_gains(videos, days).where("gain is not null")
            .groupBy("playlist_id", month_key("published").alias("published_month"))
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("gain").alias("view_gain")))


def weekly_digest(channels: DataFrame, videos: DataFrame, days: int = 7) -> DataFrame:
    """One row per channel: its newest name and subscribers, the subscribers and views gained
    in the ``days`` days up to the newest channel day, videos published in them, and its place
    among all channels by views gained.

    A counter missing on a day stands at its last known value.  Gains are null for a channel
    without a value at the start of the period, which then has no place.
    """
    newest = newest_day(channels)
    start = F.date_sub(newest, days)
    daily = channels.groupBy("playlist_id", "inserted_date").agg(
        F.min("channel_name").alias("channel_name"),
        *[F.max(c).alias(c) for c in ("subscriber", "views")])

    def latest(counter: str, until: Column | None = None) -> Column:
        known = F.col(counter).isNotNull()
        known = known if until is None else known & (F.col("inserted_date") <= until)
        return F.max_by(F.when(known, F.col(counter)), F.when(known, F.col("inserted_date")))

    each = daily.groupBy("playlist_id").agg(
        F.max_by("channel_name", "inserted_date").alias("channel_name"),
        latest("subscriber").alias("subscribers"), latest("views").alias("_views"),
        latest("subscriber", start).alias("_subscribers"), latest("views", start).alias("_base"))
    uploads = (videos.where((F.col("published_date") > start) & (F.col("published_date") <= newest))
               .select("playlist_id", "video_id").distinct()
               .groupBy("playlist_id").agg(F.count("video_id").alias("uploads")))
    digest = each.join(uploads, "playlist_id", "left").select(
        "playlist_id", "channel_name", "subscribers",
        (F.col("subscribers") - F.col("_subscribers")).alias("subscriber_gain"),
        (F.col("_views") - F.col("_base")).alias("view_gain"),
        F.coalesce("uploads", F.lit(0)).alias("uploads"))
    return place_overall(digest, "view_gain")


def carried_totals(channels: DataFrame) -> DataFrame:
    """Sums of the channel counters on every calendar day, each channel counting with its last
    known value: ``day``, the sums, ``channels`` seen so far and how many of them were
    ``carried`` because they have no row that day.

    Each channel only adds its changes, on the days that bring one; the running total of all
    changes is the sum.  So there is no row for every channel and day, and only the sums of
    single days are put in order.
    """
    daily = channels.groupBy("playlist_id", "inserted_date").agg(
        *[F.max(c).alias(c) for c in COUNTERS])
    past = Window.partitionBy("playlist_id").orderBy("inserted_date")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    changes = daily.withColumns(
        {f"_{c}": F.last(c, ignorenulls=True).over(before) for c in COUNTERS}
        | {"_first": F.row_number().over(past) == 1})
    per_day = changes.groupBy(F.col("inserted_date").alias("day")).agg(
        *[F.sum(F.col(c) - F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in COUNTERS],
        *[F.count_if(F.col(c).isNotNull()).alias(f"_{c}") for c in COUNTERS],
        F.count_if("_first").alias("_new"), F.count(F.lit(1)).alias("_present"))
    calendar = (channels.agg(F.min("inserted_date").alias("low"), F.max("inserted_date").alias("high"))
                .where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return calendar.join(per_day, "day", "left").select(
        "day", *[F.when(total(f"_{c}") > 0, total(c)).alias(name) for c, name in COUNTERS.items()],
        total("_new").alias("channels"),
        (total("_new") - F.coalesce("_present", F.lit(0))).alias("carried"))


def launch_curve(videos: DataFrame, last_age: int = 7) -> DataFrame:
    """``playlist_id, age_days, videos, mean_views, median_views``: how many views videos have
    so many days after publication, up to ``last_age``.

    A video counts once per age, with its greatest views of that day.  Rows without a playlist
    or views are left out, and ages without any value give no row."""
    aged = (videos.withColumn("age_days", F.date_diff("inserted_date", "published_date"))
            .where(F.col("age_days").between(0, last_age) & F.col("playlist_id").isNotNull()
                   & F.col("views").isNotNull())
            .groupBy("playlist_id", "age_days", "video_id").agg(F.max("views").alias("views")))
    keys = ["playlist_id", "age_days"]
    means = aged.groupBy(*keys).agg(F.count("video_id").alias("videos"),
                                    F.avg("views").alias("mean_views"))
    return means.join(group_median(aged, keys, "views", "median_views"), keys)
