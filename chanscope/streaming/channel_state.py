"""A continuously current table of each channel's newest snapshot row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chanscope import schemas
from chanscope.operators.typing import type_channels
from chanscope.session import fresh_folder
from chanscope.sources.tables import stream
from chanscope.streaming.state import StateTable, read_state


def start_channel_latest(spark: SparkSession, root: str, state_path: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that upserts channel snapshot rows by playlist into the
    current-state table at ``state_path``: per channel, the distinct typed rows of
    its newest day (a late row for an older day never replaces a newer one).

    Progress is kept in ``checkpoint``; a replayed batch merges to the same state.
    With ``processing_time`` the query keeps polling; otherwise it catches up and stops.
    """
    state = StateTable(spark, state_path, schemas.CHANNEL, "playlist_id", "inserted_date")

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        state.upsert(type_channels(batch.distinct()))

    writer = (stream(spark, root, "channel_snapshots", files_per_batch).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def stream_channel_latest(spark: SparkSession, root: str, state_path: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None
                          ) -> DataFrame:
    """Catch the current-state table up with every channel row landed so far and
    return the state as read back."""
    work = fresh_folder(spark, "channel-latest")
    state_path = state_path or f"{work}/state"
    checkpoint = checkpoint or f"{work}/_checkpoint"
    start_channel_latest(spark, root, state_path, checkpoint, files_per_batch).awaitTermination()
    return read_state(spark, state_path, schemas.CHANNEL)
