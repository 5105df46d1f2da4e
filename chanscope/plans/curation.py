"""Promotion of raw snapshot days into the four curated Parquet tables.

Curated layout under one root folder:

* ``channel_data``        distinct typed channel rows, partitioned by ``inserted_date``
* ``video_details``       the video dimension, partitioned by ``playlist_id, inserted_date``
* ``video_details_dly``   the four lifetime counters, partitioned by ``inserted_date``
* ``channel_data_mnthly`` monthly sums of the newest snapshot, partitioned by
  ``channel_name, published_month`` and always replaced in full

The load mark is the oldest of the three dated tables' newest days, so a run that
stopped between writes reloads the days some table is missing.  Dated tables are
replaced partition by partition, which makes reruns idempotent, and the monthly
table is rebuilt before the last dated table is written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope import schemas
from chanscope.functions.dates import date_value
from chanscope.operators.aggregates import monthly_sums
from chanscope.operators.joins import attach_channel
from chanscope.operators.snapshots import (
    DEFAULT_LOAD_MARK,
    combine,
    distinct_videos,
    latest_snapshot,
    load_mark as mark_of,
    newer_than,
    on_days,
)
from chanscope.operators.typing import (
    type_channels,
    type_videos,
    video_daily_metrics,
    video_dimension,
)
from chanscope.plans import inputs
from chanscope.session import fresh_folder
from chanscope.sources import raw_csv
from chanscope.sources.catalog import register_table
from chanscope.sources.curated import (
    overwrite_empty,
    path_exists,
    read_curated,
    try_read_curated,
    vanished_folders,
    write_curated,
)
from chanscope.sources.tables import load
from chanscope.streaming.arrivals import late_arrivals, route_arrivals

CHANNEL_DATA = "channel_data"
VIDEO_DETAILS = "video_details"
VIDEO_DETAILS_DLY = "video_details_dly"
CHANNEL_DATA_MNTHLY = "channel_data_mnthly"

LAYOUT = {
    CHANNEL_DATA: (schemas.CHANNEL, ["inserted_date"]),
    VIDEO_DETAILS: (schemas.VIDEO_DIMENSION, ["playlist_id", "inserted_date"]),
    VIDEO_DETAILS_DLY: (schemas.VIDEO_METRICS, ["inserted_date"]),
    CHANNEL_DATA_MNTHLY: (schemas.CHANNEL_MONTHLY, ["channel_name", "published_month"]),
}
DATED = (CHANNEL_DATA, VIDEO_DETAILS, VIDEO_DETAILS_DLY)


def _path(curated_root: str, table: str) -> str:
    return f"{curated_root.rstrip('/')}/{table}"


def read_table(spark: SparkSession, curated_root: str, table: str,
               days: list[dt.date] | None = None) -> DataFrame:
    return read_curated(spark, _path(curated_root, table), *LAYOUT[table], days)


class CuratedTables(inputs.Snapshots):
    """The curated tables as report inputs, in place of the raw ones.

    Each table's newest day is its own.  Videos come without counters, which are in the
    metrics table, and rows are distinct and typed already.
    """

    def __init__(self, spark: SparkSession, curated_root: str):
        super().__init__(spark, curated_root)

    @cached_property
    def raw_videos(self) -> DataFrame:
        return read_table(self.spark, self.root, VIDEO_DETAILS)

    @cached_property
    def raw_channels(self) -> DataFrame:
        return read_table(self.spark, self.root, CHANNEL_DATA)

    @property
    def videos(self) -> DataFrame:
        return self.raw_videos

    @property
    def channels(self) -> DataFrame:
        return self.raw_channels

    @cached_property
    def latest_videos(self) -> DataFrame:
        # The day is found first, so that each report opens only the files of that day.
        newest = self.raw_videos.agg(F.max("inserted_date")).first()[0]
        return read_table(self.spark, self.root, VIDEO_DETAILS, [newest] if newest else [])

    @cached_property
    def latest_metrics(self) -> DataFrame:
        return latest_snapshot(read_table(self.spark, self.root, VIDEO_DETAILS_DLY))

    @cached_property
    def monthly(self) -> DataFrame:
        return read_table(self.spark, self.root, CHANNEL_DATA_MNTHLY)


def curated_load_mark(spark: SparkSession, curated_root: str,
                      default: dt.date = DEFAULT_LOAD_MARK) -> dt.date:
    """The load mark over the three dated curated tables (one small aggregate).

    A table that was never written counts as empty and gives ``default``; any
    other read failure propagates.
    """
    tables = [try_read_curated(spark, _path(curated_root, t), LAYOUT[t][0]) for t in DATED]
    if any(t is None for t in tables):
        return default
    return mark_of(tables, default).first()[0]


def monthly_table(raw_videos: DataFrame, raw_channels: DataFrame) -> DataFrame:
    """The monthly table: counter sums of the newest raw snapshot by channel name,
    playlist and month of publication, names taken from the same day's channel rows."""
    latest = type_videos(distinct_videos(latest_snapshot(raw_videos)))
    sums = monthly_sums(attach_channel(latest, raw_channels))
    return sums.select(*[f.name for f in schemas.CHANNEL_MONTHLY.fields])


def write_monthly(spark: SparkSession, monthly: DataFrame, path: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace the whole monthly table (a renamed channel must not leave its old
    partitions behind) and return it as read back.

    The default layout, one folder per channel name and month, holds about one row
    per file once there are many channels; ``partition_by=["published_month"]``
    keeps month pruning with far fewer files.
    """
    partition_by = partition_by or LAYOUT[CHANNEL_DATA_MNTHLY][1]
    write_curated(monthly, path, partition_by, replace_all=True)
    return read_curated(spark, path, schemas.CHANNEL_MONTHLY, partition_by)


def register_curated(spark: SparkSession, curated_root: str, database: str,
                     written: dict[str, DataFrame] | None = None) -> None:
    """Expose the curated tables in the catalog and make new partitions visible: of the
    tables in ``written`` those of its rows, of others all that are in the folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{curated_root.rstrip('/')}/_catalog'")
    for table, (schema, parts) in LAYOUT.items():
        register_table(spark, f"{database}.{table}", _path(curated_root, table), schema, parts,
                       written=(written or {}).get(table))


def promote(spark: SparkSession, raw_videos: DataFrame, raw_channels: DataFrame,
            curated_root: str, as_of: str | dt.date | None = None,
            days: Iterable[str | dt.date] | None = None, database: str | None = None
            ) -> DataFrame:
    """Promote raw snapshot days into the curated tables and report what they hold.

    Without ``days``, every raw day strictly after the load mark is promoted, and
    nothing is written when the mark equals ``as_of`` (default: today).  With ``days``
    (a backfill), exactly those days are re-promoted whatever the mark.  Returns one
    row per dated table and day (with ``days``, the promoted ones) with the rows the
    table holds for it, and one row for the monthly table with its total row count, so
    a rerun reports the same as the run before it.
    """
    if days is None:
        mark = curated_load_mark(spark, curated_root)
        today = date_value(as_of) if as_of is not None else F.current_date()
        if spark.range(1).select(today).first()[0] == mark:
            return held_rows(spark, curated_root)
        new_videos = distinct_videos(newer_than(raw_videos, mark))
        new_channels = newer_than(raw_channels, mark).distinct()
    else:
        days = list(days)
        new_videos = distinct_videos(on_days(raw_videos, days))
        new_channels = on_days(raw_channels, days).distinct()
    typed_videos = type_videos(new_videos)

    write_curated(type_channels(new_channels), _path(curated_root, CHANNEL_DATA),
                  LAYOUT[CHANNEL_DATA][1], tie_breaker="playlist_id")
    corrects = days is not None and path_exists(spark, _path(curated_root, VIDEO_DETAILS))
    write_curated(video_dimension(typed_videos), _path(curated_root, VIDEO_DETAILS), LAYOUT[VIDEO_DETAILS][1],
                  tie_breaker="video_id")
    if corrects:
        # A corrected day can lack playlists that its earlier version had.
        schema, parts = LAYOUT[VIDEO_DETAILS]
        held = spark.read.schema(schema).parquet(_path(curated_root, VIDEO_DETAILS))
        overwrite_empty(spark, vanished_folders(held, new_videos, parts), schema, parts)
    write_monthly(spark, monthly_table(raw_videos, raw_channels),
                  _path(curated_root, CHANNEL_DATA_MNTHLY))
    write_curated(video_daily_metrics(typed_videos), _path(curated_root, VIDEO_DETAILS_DLY), LAYOUT[VIDEO_DETAILS_DLY][1],
                  tie_breaker="video_id")
    if database:
        register_curated(spark, curated_root, database, {
            CHANNEL_DATA: new_channels, VIDEO_DETAILS: new_videos, VIDEO_DETAILS_DLY: new_videos})

    if days is None:
        return held_rows(spark, curated_root)
    # The days written are few (one value per calendar day), so they become a
    # literal partition filter: the counts read only those days' folders.
    video_days = [r[0] for r in new_videos.select("inserted_date").distinct().collect()]
    channel_days = [r[0] for r in new_channels.select("inserted_date").distinct().collect()]
    return held_rows(spark, curated_root, {
        CHANNEL_DATA: channel_days, VIDEO_DETAILS: video_days, VIDEO_DETAILS_DLY: video_days})


def held_rows(spark: SparkSession, curated_root: str,
              days: dict[str, list[dt.date]] | None = None) -> DataFrame:
    """Rows that each dated table holds per promoted day (all days, or ``days`` of each
    table), and the monthly table's total.  A rerun that writes nothing thus reports the
    same as the run that wrote the tables."""
    parts = []
    for table in DATED:
        held = read_table(spark, curated_root, table, None if days is None else days[table])
        parts.append(held.groupBy("inserted_date").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), "inserted_date", "row_count"))
    parts.append(read_table(spark, curated_root, CHANNEL_DATA_MNTHLY).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(CHANNEL_DATA_MNTHLY).alias("table_name"),
        F.lit(None).cast("date").alias("inserted_date"), "row_count"))
    return combine(parts)


def database_of(curated_root: str) -> str:
    """Catalog database of a curated folder: the same name on every run."""
    return f"curated_{hashlib.md5(curated_root.rstrip('/').encode()).hexdigest()[:10]}"


def promote_snapshots(spark: SparkSession, root: str, curated_root: str | None = None,
                      as_of: str | dt.date | None = None, database: str | None = None
                      ) -> DataFrame:
    """Incremental promotion of the raw tables into curated tables (a fresh folder by
    default, so every raw day is newer than the default load mark)."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    return promote(spark, inputs.raw_videos(spark, root), inputs.raw_channels(spark, root),
                   curated_root, as_of=as_of, database=database or database_of(curated_root))


def promote_backfill(spark: SparkSession, root: str,
                     days: Iterable[str | dt.date] = ("2026-03-03", "2026-03-09"),
                     curated_root: str | None = None, database: str | None = None
                     ) -> DataFrame:
    """Re-promote the given raw days whatever the load mark; other days' partitions
    are left as they are and the monthly table is rebuilt from the newest raw day."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    return promote(spark, inputs.raw_videos(spark, root), inputs.raw_channels(spark, root),
                   curated_root, days=days, database=database or database_of(curated_root))


def channel_monthly(spark: SparkSession, root: str, curated_root: str | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Build the curated monthly table from the newest snapshot, replacing the whole
    table, and return it as read back."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    monthly = monthly_table(inputs.raw_videos(spark, root), inputs.raw_channels(spark, root))
    return write_monthly(spark, monthly, _path(curated_root, CHANNEL_DATA_MNTHLY), partition_by)


def raw_channels_roundtrip(spark: SparkSession, root: str, out: str | None = None
                           ) -> DataFrame:
    """Write typed channel rows as header CSV by day (twice: the rerun replaces the
    first write) and return them as read back with a fixed schema."""
    out = out or fresh_folder(spark, "raw-channels")
    typed = type_channels(inputs.raw_channels(spark, root))
    for _ in range(2):
        raw_csv.write_raw_channels(typed, out)
    return raw_csv.read_raw(spark, out, "channel")


def raw_videos_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed video rows as header CSV by playlist and day (twice) and return
    them as read back; a null playlist reads back as null."""
    out = out or fresh_folder(spark, "raw-videos")
    typed = type_videos(inputs.raw_videos(spark, root))
    for _ in range(2):
        raw_csv.write_raw_videos(typed, out)
    return raw_csv.read_raw(spark, out, "video")


def partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per (playlist, day) partition of a raw video catalog table, read by name."""
    return (spark.table(table).groupBy("playlist_id", "inserted_date")
            .agg(F.count(F.lit(1)).alias("row_count")))


def register_raw_videos(spark: SparkSession, name: str, path: str) -> None:
    """Expose a raw video CSV folder as catalog table ``name`` and make every
    partition landed so far visible."""
    register_table(spark, name, path, schemas.RAW_VIDEO, raw_csv.VIDEO_PARTITIONS, fmt="csv",
                   options=raw_csv.READ_OPTIONS)


def late_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Snapshot days with files that arrived after files of a newer day (one small
    distinct list: at most one value per snapshot day)."""
    flagged = late_arrivals(route_arrivals(load(spark, root, "arrivals")))
    return sorted(r[0] for r in flagged.select("inserted_date").distinct().collect())


def promote_late_arrivals(spark: SparkSession, root: str, curated_root: str | None = None,
                          database: str | None = None) -> DataFrame:
    """Re-promote every snapshot day that received a late file, so files a load-mark
    run skipped reach the curated tables; other days are left as they are."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    return promote(spark, inputs.raw_videos(spark, root), inputs.raw_channels(spark, root),
                   curated_root, days=late_days(spark, root),
                   database=database or database_of(curated_root))
