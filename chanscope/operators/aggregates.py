"""Aggregations behind the curated monthly table and the report charts.

All aggregates here are plain ``groupBy`` aggregations, which Spark computes in two
phases (a partial aggregate before the shuffle, a final one after), so a channel
holding a large share of the rows never sends its raw rows to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions import join_ids, month_key, month_label, months_before
from chanscope.functions.dates import date_value


def monthly_sums(videos: DataFrame, group: tuple[str, ...] = ("channel_name", "playlist_id"),
                 date_col: str = "published_date") -> DataFrame:
    """Sums of the four counters by group and month of publication (not of watching).

    Sums skip nulls; a group whose values are all null sums to null.
    """
    return (videos.withColumn("published_month", month_key(date_col))
            .groupBy(*group, "published_month")
            .agg(F.sum("views").alias("totalviews"), F.sum("likes").alias("totallikes"),
                 F.sum("favorite").alias("totalfavorite"),
                 F.sum("comments").alias("totalcomments")))


def count_videos(df: DataFrame) -> DataFrame:
    """Non-null video ids per channel name and playlist (rows, not distinct ids)."""
    return df.groupBy("channel_name", "playlist_id").agg(F.count("video_id").alias("video_count"))


def count_by_month(df: DataFrame, date_col: str = "published_date") -> DataFrame:
    """Rows per channel name and month of publication, with the month's label."""
    return (df.withColumn("published_month", month_key(date_col))
            .groupBy("channel_name", "published_month")
            .agg(F.count(F.lit(1)).alias("video_counts"))
            .select("channel_name", "video_counts", "published_month",
                    month_label("published_month").alias("publishedmonthyear")))


def month_axis(df: DataFrame) -> DataFrame:
    """The distinct months of a monthly frame with their labels, in calendar order."""
    return (df.select("published_month", "publishedmonthyear").distinct()
            .orderBy("published_month"))


def exact_percent(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded to a whole number, halves to even, computed
    with exact integer arithmetic (12.5 gives 12, 87.5 gives 88); null when the
    total is 0 or either side is null."""
    num = part.cast("decimal(38,0)") * F.lit(100)
    den = total.cast("decimal(38,0)")
    quotient = (num - F.pmod(num, den)) / den
    remainder2 = F.pmod(num, den) * F.lit(2)
    bump = (F.when(remainder2 > den, F.lit(1))
            .when((remainder2 == den) & (F.pmod(quotient, F.lit(2)) == 1), F.lit(1))
            .otherwise(F.lit(0)))
    return F.when(den != 0, (quotient + bump).cast("int"))


def share_of_total(df: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Each row's whole-number percentage of the column total (the numbers behind a
    pie chart).  The total is a scalar subquery: one partial-aggregated pass, no
    cross join and no single-partition window."""
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(out, exact_percent(F.col(value), total))


def month_grid(keys: DataFrame, as_of: Column | str | dt.date, months: int = 11) -> DataFrame:
    """Every key crossed with the ``months + 1`` month keys ending with ``as_of``'s month,
    generated per key by ``explode(sequence)`` rather than a cross join."""
    first = F.trunc(months_before(date_value(as_of), months), "month")
    return keys.select("*", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("_i")) \
        .withColumn("published_month", month_key(F.add_months(first, F.col("_i")))) \
        .drop("_i")


def trend_matrix(trend: DataFrame, as_of: Column | str | dt.date, months: int = 11
                 ) -> DataFrame:
    """Long form of the month-by-channel grid: every month of the window for every
    channel present, with 0 where a channel published nothing that month."""
    channels = trend.select("channel_name").distinct()
    grid = month_grid(channels, as_of, months)
    counts = trend.select(F.col("channel_name").alias("_name"),
                          F.col("published_month").alias("_month"),
                          F.col("video_counts").alias("_count"))
    joined = grid.join(counts, F.col("channel_name").eqNullSafe(F.col("_name"))
                       & (F.col("published_month") == F.col("_month")), "left")
    return joined.select("published_month",
                         month_label("published_month").alias("publishedmonthyear"),
                         "channel_name",
                         F.coalesce(F.col("_count"), F.lit(0)).cast("bigint")
                         .alias("video_counts"))


def trend_matrix_wide(matrix: DataFrame) -> DataFrame:
    """The grid laid out wide, one column per channel, for a line chart.  The set of
    columns is the set of channels, so this is for chart-sized results only."""
    return (matrix.groupBy("published_month", "publishedmonthyear")
            .pivot("channel_name").agg(F.sum("video_counts"))
            .orderBy("published_month"))


def channel_series(df: DataFrame, group: str = "channel_name",
                   fields: tuple[str, ...] = ("published_month", "publishedmonthyear",
                                              "totalviews")) -> DataFrame:
    """One ordered series per channel: the sorted array of (month, label, value)
    structs, in one pass instead of one query per channel."""
    return df.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("series"))


def batch_ids(page_items: DataFrame, size: int = 50) -> DataFrame:
    """Split each playlist's listing, in page and item order, into comma-joined
    request batches of at most ``size`` ids.

    The global position of an item is its page's offset (a running sum of page
    sizes over the few pages of one playlist) plus its position in the page; each
    batch then holds at most ``size`` ids, so no group is ever large.
    """
    keys = ["inserted_date", "playlist_id"]
    page_sizes = page_items.groupBy(*keys, "page_no").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys).orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = page_sizes.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    positioned = (page_items.join(offsets, keys + ["page_no"], "inner")
                  .withColumn("_pos", F.col("_offset") + F.col("item_no")))
    return (positioned.withColumn("batch_no", F.floor(F.col("_pos") / size).cast("int"))
            .groupBy(*keys, "batch_no")
            .agg(F.sort_array(F.collect_list(F.struct("_pos", "video_id"))).alias("_items"))
            .select(*keys, "batch_no",
                    join_ids(F.transform("_items", lambda x: x["video_id"])).alias("ids"),
                    F.size("_items").cast("int").alias("n_ids")))
