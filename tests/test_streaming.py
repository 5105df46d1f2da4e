import datetime as dt
import json
import os
import shutil

import pytest

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chanscope import schemas
from chanscope.operators.snapshots import latest_per_key
from chanscope.plans import history, inputs
from chanscope.session import fresh_folder
from chanscope.sources.catalog import register_table
from chanscope.sources.tables import load
from chanscope.streaming import channel_state
from chanscope.streaming.state import StateTable, read_state, upsert_latest

D = dt.date


def event(event_id, received, keys):
    # Made-up object-created events for the test.
    body = {"Records": [{"eventTime": "2026-03-02T01:00:00Z", "s3": {"object": {"key": k}}}
                        for k in keys]}
    return (event_id, received, json.dumps(body))


def split_table(spark, src_root, name, dest, parts, by="inserted_date"):
    """Copy table ``name`` into ``dest`` as ``parts`` Parquet files split by a hash of
    ``by``, so a file stream sees several arrivals."""
    df = load(spark, src_root, name)
    for i in range(parts):
        (df.where(F.pmod(F.hash(by), F.lit(parts)) == i).coalesce(1).write
         .mode("overwrite").parquet(os.path.join(dest, f"{name}.parquet", f"part{i}")))


def test_channel_stream_restart_equals_batch(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = fresh_folder(spark, "stream-test")
    state, checkpoint = f"{work}/state", f"{work}/ckpt"
    landing = f"{work}/landing"
    os.makedirs(f"{landing}/channel_snapshots.parquet")
    first = fresh_folder(spark, "stream-src")
    split_table(spark, root, "channel_snapshots", first, 3)
    parts = sorted(os.listdir(f"{first}/channel_snapshots.parquet"))
    files = [os.path.join(first, "channel_snapshots.parquet", p, f)
             for p in parts for f in os.listdir(os.path.join(first, "channel_snapshots.parquet", p))
             if f.endswith(".parquet")]
    # Newest days land first, older (late) files afterwards, with a restart in between.
    files.reverse()
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        shutil.copy(f, f"{landing}/channel_snapshots.parquet/f{i}.parquet")
    channel_state.stream_channel_latest(spark, landing, state, checkpoint, files_per_batch=1)
    for i, f in enumerate(files[half:], start=half):
        shutil.copy(f, f"{landing}/channel_snapshots.parquet/f{i}.parquet")
    got = channel_state.stream_channel_latest(spark, landing, state, checkpoint, files_per_batch=1)
    want = latest_per_key(inputs.channels(spark, root), "playlist_id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_current_state_merge_order_does_not_matter(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    days = sorted(r[0] for r in inputs.raw_videos(spark, root).select("inserted_date")
                  .distinct().collect())
    one_shot = history.video_current_state(spark, root)
    forward = history.video_current_state(spark, root, days=[[d] for d in days[:4]] + [days[4:]])
    shuffled = history.video_current_state(spark, root, days=[days[6:], days[:6], days[2:5]])
    expect = sorted(map(tuple, one_shot.collect()), key=str)
    assert sorted(map(tuple, forward.collect()), key=str) == expect
    assert sorted(map(tuple, shuffled.collect()), key=str) == expect


def test_upsert_keeps_ties_and_ignores_older_rows(spark):
    schema = schemas.CHANNEL
    path = f"{fresh_folder(spark, 'state-test')}/state"
    newer = spark.createDataFrame([("A", 1, 1, 1, "p", D(2024, 1, 2)),
                                   ("A", 2, 1, 1, "p", D(2024, 1, 2))], schema)
    older = spark.createDataFrame([("A old", 9, 9, 9, "p", D(2024, 1, 1))], schema)
    upsert_latest(spark, path, newer, "playlist_id", "inserted_date", schema)
    upsert_latest(spark, path, older, "playlist_id", "inserted_date", schema)
    upsert_latest(spark, path, newer, "playlist_id", "inserted_date", schema)
    got = sorted(r.subscriber for r in read_state(spark, path, schema).collect())
    assert got == [1, 2]


def test_state_survives_a_stop_before_the_new_version(spark, monkeypatch):
    schema = schemas.CHANNEL
    rows = lambda day, n: spark.createDataFrame(
        [(f"n{day}", day, 1, 1, f"p{i}", D(2024, 1, day)) for i in range(n)], schema)
    table = StateTable(spark, f"{fresh_folder(spark, 'state-test')}/state", schema,
                       "playlist_id", "inserted_date", buckets=4)
    table.upsert(rows(1, 40))
    before = sorted(table.read().collect())
    updates = rows(6, 40)
    with monkeypatch.context() as patch:  # stops when the new version is to be written
        patch.setattr(type(spark), "createDataFrame", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(updates)
    assert sorted(table.read().collect()) == before
    for day in (2, 3, 4, 5):
        table.upsert(rows(day, 30))
    held = {r.playlist_id: r.subscriber for r in table.read().collect()}
    assert held == {f"p{i}": 5 if i < 30 else 1 for i in range(40)}
    assert len(os.listdir(f"{table.path}/data")) <= 3


def test_only_written_partitions_are_added_to_the_catalog(spark):
    path = f"{fresh_folder(spark, 'partitions')}/t"
    schema = StructType([StructField("v", IntegerType()), StructField("p", StringType())])
    rows = lambda *values: spark.createDataFrame([(1, v) for v in values], schema)
    rows("a'b").write.partitionBy("p").parquet(path)
    register_table(spark, "few_partitions", path, schema, ["p"])
    new = rows("c=d/é", None)
    new.write.mode("append").partitionBy("p").parquet(path)
    rows("unseen").write.mode("append").partitionBy("p").parquet(path)
    register_table(spark, "few_partitions", path, schema, ["p"], written=new)
    assert {r.p for r in spark.table("few_partitions").collect()} == {"a'b", "c=d/é", None}
