"""Snapshot selection: newest day, load marks, date windows and key filters.

Snapshot counters are lifetime totals, so they add across videos but never across
snapshot days.  Most reports therefore start from one day: either the table-wide
newest day (``latest_snapshot``) or each key's own newest day (``latest_per_key``).
The newest day is a scalar subquery, not a collected value, so the whole report
stays one plan and the day filter can prune partitions of a partitioned table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.functions import month_key, months_before, snapshot_date
from chanscope.functions.dates import date_value

DEFAULT_LOAD_MARK = dt.date(2020, 1, 1)


def by_video(videos: DataFrame) -> DataFrame:
    """Video rows dealt out by video and day, for de-duplication or counting of whole rows.

    Snapshot files compress so well that one holds many millions of rows, nearly all
    different.  Dealt out first, they are held in as many parts as the shuffle has, not all
    in the task that reads the file.  With more parts than ``bypassMergeThreshold`` that
    task would sort its rows in memory, so there are never more.
    """
    keys, conf = ["video_id", "inserted_date"], videos.sparkSession.conf
    most = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if int(conf.get("spark.sql.shuffle.partitions", "200")) > most:
        return videos.repartition(most, *keys)
    return videos.repartition(*keys)


def distinct_videos(videos: DataFrame) -> DataFrame:
    """Identical video rows (a file landed twice) count once."""
    return by_video(videos).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows (a file landed twice) count once."""
    return df.distinct()


def combine(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates (pages, batches, days)."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stamp_snapshot(df: DataFrame, as_of: Column | str | dt.date | None = None,
                   col: str = "inserted_date") -> DataFrame:
    """Tag rows with their snapshot day (the given day, else today)."""
    return df.withColumn(col, snapshot_date(as_of))


def newest_day(df: DataFrame, col: str = "inserted_date") -> Column:
    """The greatest value of ``col`` in ``df`` as a scalar-subquery column."""
    return df.agg(F.max(col)).scalar()


def latest_snapshot(df: DataFrame, col: str = "inserted_date") -> DataFrame:
    """Rows of the table-wide newest day; keys absent on that day are absent."""
    return df.where(F.col(col) == newest_day(df, col))


def max_snapshot(tables: dict[str, DataFrame], col: str = "inserted_date") -> DataFrame:
    """One row per named table with its newest day (null when the table is empty)."""
    return combine(df.agg(F.max(col).alias("max_date"))
                   .select(F.lit(name).alias("table_name"), "max_date")
                   for name, df in tables.items())


def newer_than(df: DataFrame, mark: Column | str | dt.date, col: str = "inserted_date"
               ) -> DataFrame:
    """Rows strictly after the load mark; rows of the mark day itself are excluded."""
    return df.where(F.col(col) > date_value(mark))


def on_days(df: DataFrame, days: Iterable[str | dt.date], col: str = "inserted_date"
            ) -> DataFrame:
    """Rows of the given days only."""
    values = [date_value(d) for d in days]
    return df.where(F.col(col).isin(*values)) if values else df.where(F.lit(False))


def trailing_days(df: DataFrame, as_of: Column | str | dt.date, months: int = 11,
                  col: str = "published_date") -> DataFrame:
    """``col`` between ``as_of`` minus ``months`` calendar months and ``as_of``, both
    ends included; the first month of the window is partial."""
    end = date_value(as_of)
    return df.where(F.col(col).between(months_before(end, months), end))


def trailing_months(df: DataFrame, as_of: Column | str | dt.date, months: int = 11,
                    col: str = "published_date", key_col: str = "published_month"
                    ) -> DataFrame:
    """Whole calendar months: month key of ``col`` within the ``months + 1`` months
    ending with the month of ``as_of``.  Adds the month key as ``key_col``."""
    end = date_value(as_of)
    keyed = df.withColumn(key_col, month_key(col))
    return keyed.where(F.col(key_col).between(month_key(months_before(end, months)),
                                              month_key(end)))


def for_channels(df: DataFrame, keys: Iterable[str] | DataFrame, on: str = "playlist_id"
                 ) -> DataFrame:
    """Restrict to chosen channels: a list of key values, or a table of keys (joined
    as a semi join, so a long key list is never inlined into the plan)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(on).distinct(), on, "left_semi").select(*df.columns)
    values = list(keys)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(on).isin(*values))


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "inserted_date"
                   ) -> DataFrame:
    """Each key's rows at its own greatest ``order``, ties kept.

    A key missing from the newest snapshot keeps its last rows.  The rank filter
    sits directly on the window, so Spark limits each group before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def load_mark_of(maxima: DataFrame, default: dt.date = DEFAULT_LOAD_MARK) -> DataFrame:
    """One-row frame ``load_mark``: the smallest of the tables' newest days, or the
    default when any of them is null (an empty table)."""
    return maxima.agg(
        F.when(F.count_if(F.col("max_date").isNull()) > 0, F.lit(default))
        .otherwise(F.min("max_date")).alias("load_mark"))


def load_mark(tables: Iterable[DataFrame | None], default: dt.date = DEFAULT_LOAD_MARK,
              col: str = "inserted_date") -> DataFrame:
    """The incremental load mark over curated tables.

    ``None`` stands for a table that does not exist yet; then, or when any table is
    empty, the mark is ``default`` so every day is loaded.  Other read failures are
    raised by the caller's read, never replaced by the default.
    """
    tables = list(tables)
    present = [t for t in tables if t is not None]
    if not present:
        raise ValueError("load_mark needs at least one table; pass None for a missing one")
    maxima = max_snapshot({str(i): t for i, t in enumerate(present)}, col)
    mark = load_mark_of(maxima, default)
    if len(present) < len(tables):
        mark = mark.select(F.lit(default).alias("load_mark"))
    return mark
