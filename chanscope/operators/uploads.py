"""Guidance for new uploads: words of titles, and views to expect after a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanscope.operators.ranking import group_median
from chanscope.operators.snapshots import latest_snapshot, newest_day

# A letter or number, then letters, numbers and the marks that some scripts add to them.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"

FIRST_AGE, WEEK_AGE = 1, 7
# Weight that keeps the forecast's slope near none while there are few examples.
CAUTION = 10.0


def title_words(videos: DataFrame) -> DataFrame:
    """``playlist_id, word, videos, median_views, channel_median``: for each word in the titles
    of a channel's videos on the newest day, the exact median of their views beside that of all
    its videos.

    Words are compared in lower case; accents count.  A video counts once per word, with its
    greatest views; rows without a playlist and videos without views are left out.
    """
    each = (latest_snapshot(videos).where(F.col("playlist_id").isNotNull())
            .groupBy("playlist_id", "video_id")
            .agg(F.max("views").alias("views"), F.collect_set("title").alias("titles"))
            .where(F.col("views").isNotNull()))
    found = F.flatten(F.transform("titles", lambda t: F.transform(
        F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), F.lower)))
    words = each.select("playlist_id", "views", F.explode(F.array_distinct(found)).alias("word"))
    key = ["playlist_id", "word"]
    return (words.groupBy(*key).agg(F.count(F.lit(1)).alias("videos"))
            .join(group_median(words, key, "views", "median_views"), key)
            .join(group_median(each, ["playlist_id"], "views", "channel_median"), "playlist_id")
            .select(*key, "videos", "median_views", "channel_median"))


def first_week(videos: DataFrame) -> DataFrame:
    """Per video: its publishing day, and its views one day (``first_views``) and a week
    (``week_views``) after it, null where that day has none."""
    of_video = Window.partitionBy("video_id")
    age = F.date_diff("inserted_date", "published_date")
    return (videos.select("video_id", "inserted_date", "views",
                          F.min("published_date").over(of_video).alias("published_date"))
            .groupBy("video_id", "published_date")
            .agg(F.max(F.when(age == FIRST_AGE, F.col("views"))).alias("first_views"),
                 F.max(F.when(age == WEEK_AGE, F.col("views"))).alias("week_views")))


def first_week_forecast(videos: DataFrame, known_days: int = 3) -> DataFrame:
    """``video_id, published_date, first_views, week_views, predicted``: the views to expect a
    week after publication, for uploads whose first week ended less than ``known_days`` days
    before the newest day, or is still running.

    Examples are uploads whose week ended earlier, and only rows up to that day are learned
    from, so ``week_views`` (where known already) tells how good the forecast is.  Growth is
    fitted as a straight line over the logarithm of the first day's views, by one aggregate.
    Without any example ``predicted`` is null.
    """
    known_until = F.date_sub(newest_day(videos), known_days)
    ended = F.date_add("published_date", WEEK_AGE) <= known_until
    start = F.log1p("first_views")
    growth = F.log1p("week_views") - start
    examples = (first_week(videos.where(F.col("inserted_date") <= known_until)).where(ended)
                .select(start.alias("x"), growth.alias("y")).where("x is not null and y is not null"))
    number = F.count(F.lit(1))
    line = examples.agg(F.struct(
        F.avg("x").alias("x"), F.avg("y").alias("y"),
        (F.covar_pop("x", "y") * number / (F.var_pop("x") * number + CAUTION)).alias("slope")
    ).alias("line")).scalar()
    fitted = F.expm1(start + line["y"] + line["slope"] * (start - line["x"]))
    return (first_week(videos).where(~ended & F.col("first_views").isNotNull())
            .select("video_id", "published_date", "first_views", "week_views",
                    F.when(fitted < 0, 0.0).otherwise(fitted).alias("predicted")))
