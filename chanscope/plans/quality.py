"""Data-quality jobs over the raw snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chanscope import schemas
from chanscope.operators import quality as q
from chanscope.operators.snapshots import by_video
from chanscope.operators.typing import type_channels
from chanscope.plans import inputs
from chanscope.session import fresh_folder
from chanscope.sources.curated import read_curated, write_curated
from chanscope.sources.tables import load
from chanscope.streaming.arrivals import route_arrivals


def invalid_video_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine raw video rows that break a snapshot rule, each with its reasons.

    One pass writes every raw row, with its reasons, to a Parquet table under
    ``out`` (by default a fresh work folder) partitioned by ``status``: the
    quarantined rows land in ``status=quarantine``, apart from ``status=clean``.
    The quarantine is returned as read back, which scans only its own partition.
    """
    out = out or fresh_folder(spark, "invalid-video-rows")
    checked = q.with_reasons(inputs.raw_videos(spark, root)).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))
    write_curated(checked, out, ["status"], replace_all=True, tie_breaker="video_id")
    schema = StructType(schemas.RAW_VIDEO.fields
                        + [StructField("reasons", ArrayType(StringType()), True),
                           StructField("status", StringType(), True)])
    table = read_curated(spark, out, schema)
    return table.where(F.col("status") == "quarantine").drop("status")


def repeated_video_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw video rows landed more than once, with their number of copies."""
    return q.repeated_rows(by_video(inputs.raw_videos(spark, root)))


def counter_form_profile(spark: SparkSession, root: str) -> DataFrame:
    """How raw counters were written, per table, column and day."""
    return q.counter_form_profile(q.default_counter_tables(inputs.raw_videos(spark, root),
                                                           inputs.raw_channels(spark, root)))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each snapshot day across the channel and video tables."""
    return q.snapshot_coverage(inputs.raw_channels(spark, root), inputs.raw_videos(spark, root))


def video_count_gap(spark: SparkSession, root: str) -> DataFrame:
    """Reported against listed video counts per channel and day."""
    return q.video_count_gap(type_channels(inputs.raw_channels(spark, root)),
                             inputs.raw_videos(spark, root))


def recover_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Raw video rows that lost their playlist folder, given back the playlist that the
    video's other rows agree on, among all other rows."""
    return q.recover_playlists(inputs.raw_videos(spark, root))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Partitions announced without rows, or with rows that no file announced."""
    return q.landing_audit(route_arrivals(load(spark, root, "arrivals")),
                           inputs.raw_videos(spark, root), inputs.raw_channels(spark, root))
