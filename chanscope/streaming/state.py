"""Current-state tables maintained by upsert: each key's newest (or earliest) rows win.

A state table is a folder of bucket files and of versions.  An upsert reads only the hash
buckets that its updates touch, keeps each key's rows at the greatest order value (or the
least; ties kept, exact repeats once), writes these buckets to a new folder, and then writes a
version: a small list that names the folder of each bucket.  Readers follow the newest
finished version, so a run that stops anywhere leaves the table as it was.  Nothing that is
being read is ever replaced.

Applying an update again, or updates in any order, gives the same state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanscope.sources.curated import delete_folder, path_exists
from chanscope.sources.layout import cluster_for_write, partition_values

BUCKET = "_bucket"


class StateTable:
    """The state table at ``path``, with the rows of ``schema`` by ``key``.

    Each run removes the folders that it wrote itself once two versions no longer name them;
    readers have that long to finish."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, order: str,
                 newest: bool = True, buckets: int = 16):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.newest, self.buckets = key, order, newest, buckets
        self.written: set[str] = set()

    def version(self) -> tuple[int, dict[int, str]]:
        """Number of the newest finished version (0: none) and the folder of each bucket."""
        for value in reversed(partition_values(self.spark, f"{self.path}/versions", "version")):
            folder = f"{self.path}/versions/version={value}"
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                rows = self.spark.read.schema("bucket int, folder string").json(folder).collect()
                return int(value), {r.bucket: r.folder for r in rows}
        return 0, {}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all keys or those in the given buckets."""
        _, held = self.version()
        wanted = held if buckets is None else [b for b in buckets if b in held]
        folders = [f"{self.path}/{held[b]}/{BUCKET}={b}" for b in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def merge(self, rows: DataFrame) -> DataFrame:
        order = F.col(self.order).desc() if self.newest else F.col(self.order).asc_nulls_last()
        first = F.dense_rank().over(Window.partitionBy(self.key).orderBy(order))
        return rows.repartition(self.key).distinct().withColumn("_rank", first).where("_rank = 1").drop("_rank")

    def upsert(self, updates: DataFrame) -> list[int]:
        """Merge ``updates`` into the table; returns the buckets that hold their keys."""
        updates = updates.select(*[f.name for f in self.schema.fields])
        touched = sorted(r[0] for r in updates.select(self.bucket()).distinct().collect())
        if not touched:
            return touched
        number, held = self.version()
        merged = self.merge(updates.unionByName(self.read(touched))).withColumn(BUCKET, self.bucket())
        folder = f"data/{uuid.uuid4().hex}"
        cluster_for_write(merged, [BUCKET], self.key).write.partitionBy(BUCKET).parquet(
            f"{self.path}/{folder}")
        self.written.add(folder)
        new = held | dict.fromkeys(touched, folder)
        (self.spark.createDataFrame(list(new.items()), "bucket int, folder string").coalesce(1)
         .write.mode("overwrite").json(f"{self.path}/versions/version={number + 1:010d}"))
        for old in self.written - set(held.values()) - set(new.values()):
            delete_folder(self.spark, f"{self.path}/{old}")
            self.written.discard(old)
        return touched


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, key: str,
                  order: str, schema: StructType, buckets: int = 16) -> None:
    """Merge ``updates`` into the state table at ``path``, newest rows winning."""
    StateTable(spark, path, schema, key, order, buckets=buckets).upsert(updates)


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current state; empty when never written."""
    return StateTable(spark, path, schema, "", "").read()
