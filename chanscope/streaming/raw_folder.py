"""Incremental loading straight from the raw video landing folder.

The raw folder is partitioned CSV (``playlist_id=ID/inserted_date=DAY/``).  A file
stream over it sees each new file once, but a micro-batch may hold only some files
of a partition (a rerun can land a replacement next to files already seen), so each
batch only names the partitions it touched; the job then re-reads every touched
partition in full from the folder (the partition filter prunes the scan to those
folders) and replaces it in the curated video table.  Replaying a batch rewrites the
same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanscope import schemas
from chanscope.operators.snapshots import distinct_videos
from chanscope.operators.typing import type_videos
from chanscope.session import fresh_folder
from chanscope.sources.curated import path_exists, read_curated, write_curated
from chanscope.sources.raw_csv import READ_OPTIONS, VIDEO_PARTITIONS, read_raw


def reload_partitions(spark: SparkSession, raw_root: str, touched: DataFrame,
                      table_path: str) -> None:
    """Replace the curated partitions named in ``touched`` with the distinct, typed
    rows of the same raw partitions, read in full."""
    keys = touched.select(*VIDEO_PARTITIONS).distinct().collect()
    if not keys:
        return
    # One (playlist, day) pair per touched partition: a literal filter on the
    # partition columns, so only those folders are listed and read.
    wanted = F.lit(False)
    for row in keys:
        pair = F.col("inserted_date") == F.lit(row.inserted_date)
        pair = pair & (F.col("playlist_id").isNull() if row.playlist_id is None
                       else F.col("playlist_id") == F.lit(row.playlist_id))
        wanted = wanted | pair
    content = type_videos(distinct_videos(
        read_raw(spark, raw_root, "video", typed=False).where(wanted)))
    write_curated(content, table_path, VIDEO_PARTITIONS, tie_breaker="video_id")


def start_raw_ingest(spark: SparkSession, raw_root: str, table_path: str, checkpoint: str,
                     files_per_batch: int = 1000, processing_time: str | None = None
                     ) -> StreamingQuery:
    """Start the stream over the raw video folder that keeps the curated video table
    in step with it.

    A batch holds at most ``files_per_batch`` files, so the list of partitions it
    touched (collected to build the partition filter) stays bounded however long
    the backlog is.
    """
    reader = (spark.readStream.schema(schemas.RAW_VIDEO).options(**READ_OPTIONS)
              .option("maxFilesPerTrigger", files_per_batch))

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        reload_partitions(spark, raw_root, batch, table_path)

    writer = (reader.csv(raw_root).select(*VIDEO_PARTITIONS).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def ingest_raw_folder(spark: SparkSession, raw_root: str, table_path: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int = 1000
                      ) -> DataFrame:
    """Catch the curated video table up with the raw folder and return it."""
    work = fresh_folder(spark, "raw-ingest")
    table_path = table_path or f"{work}/video_details"
    checkpoint = checkpoint or f"{work}/_checkpoint"
    start_raw_ingest(spark, raw_root, table_path, checkpoint, files_per_batch).awaitTermination()
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schemas.VIDEO)
    return read_curated(spark, table_path, schemas.VIDEO)
