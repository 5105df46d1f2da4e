"""Reading the input tables of a workload folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a root folder.  It
is read with its declared schema, so only the columns a query selects are scanned
and filters on them reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its fixed schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
           ) -> DataFrame:
    """Read table ``name`` as a file stream: each new file under its path is one
    increment.  The table may be a single file or a folder of files."""
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isFile():
        # A file stream source watches a folder; narrow it to this one file.
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None
                    ) -> dict[str, DataFrame]:
    """Expose the input tables of ``root`` to SQL as temporary views named like the
    tables (all known tables present under ``root`` by default)."""
    frames = {}
    for name in names or list(TABLES):
        path = table_path(root, name)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        if names is None and not jvm_path.getFileSystem(
                spark._jsc.hadoopConfiguration()).exists(jvm_path):
            continue
        frames[name] = load(spark, root, name)
        frames[name].createOrReplaceTempView(name)
    return frames
