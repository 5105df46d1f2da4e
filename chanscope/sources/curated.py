"""Curated tables: partitioned Parquet, replaced by partition or in full."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chanscope.operators.snapshots import on_days
from chanscope.sources.folders import read_folders, write_folders
from chanscope.sources.layout import cluster_for_write


def write_curated(df: DataFrame, path: str, partition_by: list[str], replace_all: bool = False,
                  tie_breaker: str | None = None) -> None:
    """Write ``df`` as partitioned Parquet.

    By default only the partitions present in ``df`` are replaced (dynamic
    overwrite), which makes reruns of a day idempotent.  A first write has nothing to
    replace, so it skips the exchange of one folder after the other.  ``replace_all`` swaps the
    whole table, which a derived table needs when a group can disappear (a renamed
    channel must not leave its old partitions behind).  Tables partitioned by more than one
    column have a folder for every few rows and are written as ``write_folders`` says.
    """
    rows = cluster_for_write(df, partition_by, tie_breaker)
    if len(partition_by) > 1 and write_folders(rows, path, partition_by, "parquet", replace_all):
        return
    mode = "static" if replace_all or not path_exists(df.sparkSession, path) else "dynamic"
    (rows.write
     .mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy(*partition_by)
     .parquet(path))


def vanished_folders(table: DataFrame, keep: DataFrame, partition_by: list[str],
                     replaced: DataFrame | None = None, day: str = "inserted_date"
                     ) -> list[str]:
    """Partition folders of ``table`` that ``keep`` has no rows for, on the days found in
    ``replaced`` (by default ``keep`` itself).

    ``table`` is a plain read of the folder.  The list holds only partitions of the
    replaced days that have lost all their rows, which are few.
    """
    wanted = keep.select(*[F.col(c).alias(f"_{c}") for c in partition_by]).distinct()
    days = (keep if replaced is None else replaced).select(F.col(day).alias("_day")).distinct()
    held = (table.select(*partition_by, F.regexp_extract(
        "_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder")).distinct()
        .join(days, F.col(day) == F.col("_day"), "left_semi"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by]
    return [r.folder for r in held.join(wanted, same, "left_anti").select("folder").collect()]


def overwrite_empty(spark: SparkSession, folders: list[str], schema: StructType,
                    partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace the rows of these partitions by none, as an overwrite with no rows."""
    columns = StructType([f for f in schema.fields if f.name not in partition_by])
    for folder in folders:
        (spark.createDataFrame([], columns).write.mode("overwrite").format(fmt)
         .save(unquote(folder)))


def read_curated(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = (), days: list[dt.date] | None = None) -> DataFrame:
    """Read a curated table, or ``days`` of it, with its fixed schema, columns in schema order.
    One that is partitioned by more than one column (``partition_by``) is read as
    ``read_folders`` says."""
    table = read_folders(spark, path, schema, partition_by, days) if len(partition_by) > 1 else None
    if table is None:
        table = spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    return table if days is None else on_days(table, days)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def try_read_curated(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None when it was never written."""
    if not path_exists(spark, path):
        return None
    try:
        return read_curated(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
