"""Row placement before partitioned writes.

Writing with ``partitionBy`` opens one file per partition value in every task that
holds rows of it.  Range-partitioning on the partition columns plus a tie-breaker
first gives each task a contiguous run of partition values, so a folder gets few
files, while the tie-breaker lets a hot partition (one channel can hold a third of
all rows) spread over several tasks instead of landing in one.

The number of write tasks is stated explicitly (the session's shuffle partition
count), because adaptive execution would otherwise coalesce a small input into a
single task that then opens every partition's file in turn.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def write_tasks(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return int(conf.get("spark.sql.shuffle.partitions") or 200)


def cluster_for_write(df: DataFrame, partition_by: list[str], tie_breaker: str | None = None
                      ) -> DataFrame:
    cols = list(partition_by) + ([tie_breaker] if tie_breaker else [])
    if not cols:
        return df
    return df.repartitionByRange(write_tasks(df), *cols)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a folder's first partition column, from the folder names alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(unquote(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}="))
