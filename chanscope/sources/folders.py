"""Writing and reading tables with a folder for every few rows, such as one per playlist and day.

Spark's writer creates each file and folder through Hadoop, whose local file system starts a
process for every single one to set its permissions.  With a hundred thousand folders that
takes far longer than the rows do.  On a local or mounted file system, the tasks here
therefore write their files with Arrow.  Names and escapes are those of Spark's own layout,
so that its readers and the catalog see no difference.

Spark's reader keeps every file of a table in the driver's memory.  Where there are many, the
driver here only knows the folders of the first level, and the tasks find and read what is in
them.

Files are first written to a folder beside the table and then moved in whole, so that a run
that fails leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, dataset, parquet
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chanscope.sources.catalog import DEFAULT_PARTITION
from chanscope.sources.layout import write_tasks

# Workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With no more folders than this on the first level, Spark's reader lists a table well.
LISTED = 1000

# Characters that folder names hold as %XX.
ESCAPES = {c: f"%{c:02X}" for c in (*range(1, 32), 127, *map(ord, "\"#%'*/:=?\\{[]^"))}


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None on other file systems."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(folder).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _open(path: str, schema: pa.Schema, fmt: str) -> parquet.ParquetWriter | csv.CSVWriter:
    if fmt == "csv":
        # Text is quoted and inner quotes doubled; null is an empty field without quotes.
        return csv.CSVWriter(path, schema)
    return parquet.ParquetWriter(path, schema, store_schema=False)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Stretches of rows with the same first column, which is left out."""
    for batch in batches:
        start, runs = 0, pc.run_end_encode(batch.column(0))
        rows = batch.select(batch.schema.names[1:])
        for end, key in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
            yield key, rows.slice(start, end - start)
            start = end


def _write_files(batches: Iterator[pa.RecordBatch], staged: str, held: str | None,
                 partition_by: list[str], fmt: str) -> Iterator[pa.RecordBatch]:
    """Write one file per folder below ``staged``.  At a folder that ``held`` has already, stop
    and return a row."""
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}-{staged[-12:]}.{fmt}"
    for key, stretches in groupby(_runs(batches), itemgetter(0)):
        folder = "/".join(f"{column}={value.translate(ESCAPES)}"
                          for column, value in zip(partition_by, key.split("\0")))
        if held and os.path.isdir(f"{held}/{folder}"):
            yield pa.RecordBatch.from_pydict({"folder": [folder]})
            return
        os.makedirs(f"{staged}/{folder}", exist_ok=True)
        # Another attempt at the same task may be under way.
        unfinished = f"{staged}/{folder}/.{task.taskAttemptId()}-{name}"
        _, rows = next(stretches)
        with _open(unfinished, rows.schema, fmt) as out:
            out.write(rows)
            for _, rows in stretches:
                out.write(rows)
        os.replace(unfinished, f"{staged}/{folder}/{name}")


def _move(source: str, target: str) -> None:
    if not os.path.exists(target):
        os.rename(source, target)
    elif os.path.isdir(source):
        for name in os.listdir(source):
            _move(f"{source}/{name}", f"{target}/{name}")


def write_folders(df: DataFrame, path: str, partition_by: list[str], fmt: str,
                  replace_all: bool = False) -> bool:
    """Write ``df``, whose rows are dealt out by folder already, as a partitioned table of
    Parquet or CSV files (``fmt``), or add its partitions to the table at ``path``.

    Returns False, with nothing written, where Spark's writer has to do it: on other file
    systems, and when the table holds one of the partitions already, unless ``replace_all``
    swaps the whole table."""
    spark, target = df.sparkSession, local_path(df.sparkSession, path)
    if target is None:
        return False
    there = os.path.exists(target)
    above, _, name = target.rpartition("/")
    staged = f"{above}/_{name}-{uuid.uuid4().hex[:12]}"
    key = F.concat_ws("\0", *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")),
                                         F.lit(DEFAULT_PARTITION)) for c in partition_by])
    rows = (df.select(key.alias("_folder"), *[c for c in df.columns if c not in partition_by])
            .sortWithinPartitions("_folder"))
    os.makedirs(staged)
    try:
        write = partial(_write_files, staged=staged, held=target if there and not replace_all else None,
                        partition_by=partition_by, fmt=fmt)
        if rows.mapInArrow(write, "folder string").agg(F.count("folder")).first()[0]:
            return False
        if there and replace_all:
            none = spark.createDataFrame([], df.schema).write.partitionBy(*partition_by)
            none.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(path)
        elif not there:
            open(f"{staged}/_SUCCESS", "w").close()
        _move(staged, target)
    finally:
        shutil.rmtree(staged, ignore_errors=True)
    return True


def _read_files(batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema,
                partition_by: list[str], keep: pc.Expression | None, at_once: int = 10_000
                ) -> Iterator[pa.RecordBatch]:
    folders = dataset.HivePartitioning(pa.schema([schema.field(c) for c in partition_by]),
                                       null_fallback=DEFAULT_PARTITION)
    waiting, rows = [], 0
    for name in (name for batch in batches for name in batch.column(0).to_pylist()):
        table = dataset.dataset(f"{root}/{name}", schema, "parquet", partitioning=folders,
                                partition_base_dir=root)
        for found in table.to_batches(filter=keep, batch_readahead=2, fragment_readahead=2):
            waiting.append(found)
            rows += found.num_rows
            if rows >= at_once:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
    if rows:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def read_folders(spark: SparkSession, path: str, schema: StructType, partition_by: list[str],
                 days: list[dt.date] | None = None, day: str = "inserted_date") -> DataFrame | None:
    """Read a partitioned Parquet table, columns in schema order.  Returns None where Spark's
    reader should do it: on other file systems, and for small tables, as it skips the files of
    partitions that a later filter leaves out.  With ``days``, only files of these are opened."""
    root = local_path(spark, path)
    if root is None or not os.path.isdir(root):
        return None
    found = [(name,) for name in os.listdir(root) if name.startswith(f"{partition_by[0]}=")]
    if len(found) <= LISTED:
        return None
    names = spark.createDataFrame(found, "folder string")
    keep = None if days is None else pc.field(day).isin(pa.array(days, pa.date32()))
    read = partial(_read_files, root=root, schema=to_arrow_schema(schema), partition_by=partition_by,
                   keep=keep)
    return names.repartition(write_tasks(names), "folder").mapInArrow(read, schema)
